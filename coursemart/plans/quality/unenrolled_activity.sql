-- The activity of students in courses that they never joined.
SELECT student_id, course_id, count(*) AS attempts, count(DISTINCT element_id) AS elements,
       min(start_time) AS first_start, max(start_time) AS last_start,
       sum(duration_seconds)::BIGINT AS total_seconds
FROM fact_student_progress
ANTI JOIN dim_course_registrations USING (student_id, course_id)
GROUP BY ALL
