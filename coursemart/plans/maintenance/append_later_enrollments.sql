-- The stored enrollments, and the valid new ones whose student and course no other row pairs.
WITH unseen AS (
    SELECT DISTINCT registration_id, student_id, course_id, registration_date, completion_date,
           true AS is_active
    FROM later_course_registrations ANTI JOIN dim_course_registrations USING (registration_id)
), single_pairs AS (
    SELECT student_id, course_id FROM (FROM unseen UNION ALL FROM dim_course_registrations)
    GROUP BY ALL HAVING count(*) = 1
)
FROM dim_course_registrations
UNION ALL
FROM unseen
SEMI JOIN single_pairs USING (student_id, course_id)
SEMI JOIN dim_students USING (student_id) SEMI JOIN dim_courses USING (course_id)
WHERE registration_date IS NOT NULL
