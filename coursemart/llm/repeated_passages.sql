-- Every window of 13 words, with the first document that holds it.
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS position
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
), windows AS (
    SELECT doc_id, position, string_agg(word, ' ') OVER ahead AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(position, position + 13)) AS position
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content))
)
SELECT d.doc_id, count(w.position) AS n_words, count(r.position) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY w.position) FILTER (r.position IS NULL), ''))
           AS kept_sha256
FROM documents d
LEFT JOIN words w ON w.doc_id = d.doc_id
LEFT JOIN removed r ON r.doc_id = w.doc_id AND r.position = w.position
GROUP BY d.doc_id
