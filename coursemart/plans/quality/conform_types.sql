-- Uploaded scores and durations in their declared types.
WITH rounded AS (
    SELECT DISTINCT attempt_id, score AS raw, try_cast(score AS DECIMAL(18, 2)) AS points,
           epoch_us(end_time) - epoch_us(start_time) AS micros,
           sign(micros) * ((abs(micros) + 500000) // 1000000) AS whole
    FROM attempt_feed
), judged AS (
    SELECT *,
           CASE WHEN raw IS NULL THEN 'missing'
                WHEN NOT regexp_full_match(raw, '-?[0-9]+([.][0-9]+)?') THEN 'malformed'
                WHEN abs(points) <= 999.99 THEN 'ok'
                ELSE 'overflow' END AS score_status,
           CASE WHEN whole IS NULL THEN 'missing'
                WHEN whole BETWEEN -2147483648 AND 2147483647 THEN 'ok'
                ELSE 'overflow' END AS duration_status
    FROM rounded
)
SELECT attempt_id, if(score_status = 'ok', points, NULL)::DECIMAL(5, 2) AS score, score_status,
       if(duration_status = 'ok', whole, NULL)::INTEGER AS duration_seconds, duration_status
FROM judged
