-- Every uploaded attempt as a fact row, with its outcome.
SELECT a.attempt_id, a.student_id, e.course_id, e.module_id, e.lesson_id, a.element_id,
       a.start_time, a.end_time, t.duration_seconds,
       if(y.type_name = 'test', t.score, NULL) AS score, a.is_completed, e.is_required, a.batch_id,
       CASE WHEN a.student_id IS NULL OR a.element_id IS NULL OR a.start_time IS NULL
                THEN 'missing_value'
            WHEN a.student_id NOT IN (SELECT student_id FROM dim_students) THEN 'unknown_student'
            WHEN e.element_id IS NULL THEN 'unknown_element'
            WHEN t.duration_status = 'overflow'
                 OR y.type_name = 'test' AND t.score_status IN ('malformed', 'overflow')
                THEN 'bad_value'
            ELSE 'loaded' END AS outcome
FROM (SELECT DISTINCT * FROM attempt_feed) a
JOIN {{conform_types}} t ON t.attempt_id = a.attempt_id
LEFT JOIN {{element_paths}} e ON e.element_id = a.element_id
LEFT JOIN dim_element_types y ON y.type_id = e.element_type_id
