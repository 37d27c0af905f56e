-- What the archives must give back, taken from the pages themselves.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
           payload_bytes >= 100 AND page_id > first_id AS revisit
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(revisit, 'revisit', 'response') AS record_type,
       CASE WHEN revisit THEN first_id END AS refers_to
FROM payloads
