-- Whether each enrollment is active, and whether its stored flag says otherwise.
SELECT registration_id, student_id, course_id, completion_date IS NULL AS is_active,
       r.is_active IS DISTINCT FROM (completion_date IS NULL) AS flag_is_stale
FROM dim_course_registrations r
