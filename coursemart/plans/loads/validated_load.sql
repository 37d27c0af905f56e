-- Which uploaded batches are valid as a whole.
SELECT batch_id, count(*) AS attempts, count(*) FILTER (outcome <> 'loaded') AS invalid_attempts,
       invalid_attempts = 0 AS published, if(published, attempts, 0) AS published_rows
FROM {{judged_attempts}}
GROUP BY batch_id
