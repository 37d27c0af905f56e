-- An empty enrollment table takes the exported rows whose student and course are known.
SELECT 'dim_course_registrations' AS table_name, 0::BIGINT AS rows_before, count(*) AS rows_after
FROM dim_course_registrations
SEMI JOIN dim_students USING (student_id)
SEMI JOIN dim_courses USING (course_id)
