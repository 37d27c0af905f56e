-- Every window of every item against every position of every document.
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[n : n + size - 1], ' ')
                   FOR n IN range(1, len(words) - size + 2)]) AS content
    FROM split, sizes
), hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS position
    FROM windows d JOIN windows i USING (content)
    WHERE d.side = 'document' AND i.side = 'item'
)
SELECT s.id AS doc_id, len(words) AS n_words, count(DISTINCT position) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split s LEFT JOIN hit_words h ON h.id = s.id
WHERE side = 'document'
GROUP BY 1, 2
