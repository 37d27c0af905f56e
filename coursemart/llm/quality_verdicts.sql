-- Statistics word by word, and line frequencies by the lines' own letters.
WITH docs AS (
    SELECT doc_id, [source] AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS filled
    FROM documents
), triples AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest([words[n : n + 2] FOR n IN range(1, len(words) - 1)]) AS content
    FROM docs
), repeats AS (
    SELECT doc_id, len(list_distinct(flatten(list([start, start + 1, start + 2])))) AS n
    FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, host, md5(body) AS version, unnest(regexp_extract_all(
        regexp_replace(lower(body), '[^\p{L}\p{M}\n]+', '', 'g'), '[^\n]+')) AS line
    FROM docs
), counted AS (
    SELECT doc_id, length(line) AS letters,
           count(DISTINCT version) OVER (PARTITION BY host, line) AS holders,
           count(DISTINCT version) OVER (PARTITION BY host) AS hosted,
           holders > 3 AND holders > least(0.005 * hosted, 10) AS boilerplate
    FROM lines
), losses AS (
    SELECT doc_id, sum(letters) FILTER (boilerplate) / sum(letters) AS share,
           count(*) FILTER (boilerplate) AS removed
    FROM counted GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(filled) - len(list_distinct(filled)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND coalesce(share, 0) <= 0.5 AS kept,
       coalesce(share, 0) AS boilerplate_share, coalesce(removed, 0) AS n_removed_lines
FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id)
