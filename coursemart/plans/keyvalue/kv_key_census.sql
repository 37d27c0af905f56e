-- The number and the sizes of the keys of each family and kind.
SELECT regexp_extract(store_key, '^([^:]*):', 1) AS family, kind,
       count(*) AS key_count, sum(size)::BIGINT AS entry_count, max(size) AS max_size,
       first(store_key ORDER BY size DESC, store_key) AS largest_key
FROM (
    SELECT DISTINCT store_key, kind,
           coalesce(CASE kind WHEN 'hash' THEN len(hash_fields)
                              WHEN 'set' THEN len(members)
                              ELSE 1 END, 0) AS size
    FROM kv_dump
)
GROUP BY ALL
