-- The outcome and the new id of every registration record.
WITH checked AS (
    SELECT DISTINCT feed_id, student_id, course_id, f.completion_date,
           CASE WHEN student_id IS NULL OR course_id IS NULL OR f.registration_date IS NULL
                    THEN 'missing_value'
                WHEN student_id NOT IN (SELECT student_id FROM dim_students) THEN 'unknown_student'
                WHEN course_id NOT IN (SELECT course_id FROM dim_courses) THEN 'unknown_course'
                WHEN registration_id IS NOT NULL THEN 'duplicate' END AS fault
    FROM dimension_feed f
    LEFT JOIN dim_course_registrations USING (student_id, course_id)
    WHERE record_type = 'registration'
), judged AS (
    SELECT *, fault IS NULL
              AND feed_id = min(feed_id) OVER (PARTITION BY student_id, course_id, fault) AS loaded
    FROM checked
)
SELECT feed_id, student_id, course_id,
       if(loaded, 'loaded', coalesce(fault, 'duplicate')) AS outcome,
       if(loaded, completion_date IS NULL, NULL) AS is_active,
       CASE WHEN loaded
            THEN row_number() OVER (PARTITION BY loaded ORDER BY feed_id)
                 + (SELECT coalesce(max(registration_id), 0) FROM dim_course_registrations)
       END AS registration_id
FROM judged
