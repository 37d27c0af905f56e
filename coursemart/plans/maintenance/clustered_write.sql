-- A summary of each month of attempts.
SELECT date_trunc('month', start_time)::DATE AS start_month,
       count(*) AS row_count, count(DISTINCT student_id) AS students,
       min(student_id) AS min_student_id, max(student_id) AS max_student_id,
       min(start_time) AS first_start, max(start_time) AS last_start,
       sum(duration_seconds)::BIGINT AS total_seconds
FROM fact_student_progress
GROUP BY ALL
