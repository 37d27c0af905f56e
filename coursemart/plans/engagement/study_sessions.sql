-- Each student's sittings, which end after a break of more than 30 minutes.
WITH spans AS (
    SELECT student_id, element_id, progress_id, start_time,
           greatest(start_time, end_time) AS stop_time,
           max(greatest(start_time, end_time)) OVER (
               PARTITION BY student_id ORDER BY start_time, progress_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS busy_until
    FROM fact_student_progress
), numbered AS (
    SELECT *,
           count(*) FILTER (busy_until IS NULL OR start_time > busy_until + INTERVAL 30 MINUTE)
               OVER (PARTITION BY student_id ORDER BY start_time, progress_id) AS session_no,
           greatest(epoch_us(stop_time) - epoch_us(greatest(start_time, busy_until)), 0) AS new_time
    FROM spans
)
SELECT student_id, session_no::INTEGER AS session_no,
       min(start_time) AS session_start, max(stop_time) AS session_end,
       count(*) AS attempts, count(DISTINCT element_id) AS elements,
       sum(new_time) / 1e6 AS active_seconds
FROM numbered
GROUP BY ALL
