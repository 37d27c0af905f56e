-- The store's elements that have a topic key.
SELECT DISTINCT split_part(store_key, ':', 2)::BIGINT AS element_id
FROM kv_dump
WHERE kind = 'string' AND regexp_full_match(store_key, 'element_topic:[1-9][0-9]{0,17}')
