-- Consecutive new ids for the uploaded attempts, in order of their start.
SELECT attempt_id,
       row_number() OVER (ORDER BY start_time NULLS LAST, attempt_id)
           + (SELECT coalesce(max(progress_id), 0) FROM fact_student_progress) AS progress_id
FROM (SELECT DISTINCT * FROM attempt_feed)
