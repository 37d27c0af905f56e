-- One row for each group of attempts that differ only in their id.
SELECT min(progress_id) AS progress_id, * EXCLUDE (progress_id), count(*) AS copies
FROM fact_student_progress
GROUP BY ALL
