-- The unfinished enrollments in active courses that had been idle for 30 days on 2023-09-01.
WITH activity AS (
    SELECT student_id, course_id, max(start_time) AS last_start
    FROM fact_student_progress
    WHERE start_time < TIMESTAMP '2023-09-01'
    GROUP BY ALL
)
SELECT registration_id, student_id, course_id, email,
       greatest(r.registration_date, last_start) AS last_seen,
       (DATE '2023-09-01' - last_seen::DATE)::INTEGER AS idle_days,
       last_start IS NOT NULL AS ever_started
FROM dim_course_registrations r
JOIN dim_students USING (student_id)
JOIN dim_courses c USING (course_id)
LEFT JOIN activity USING (student_id, course_id)
WHERE completion_date IS NULL AND c.is_active AND idle_days >= 30
