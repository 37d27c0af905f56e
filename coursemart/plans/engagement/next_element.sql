-- The first element, and the first required one, that each unfinished enrollment has not done.
WITH to_do AS (
    SELECT r.registration_id, e.element_id, e.course_position, d.is_required
    FROM dim_course_registrations r
    JOIN {{course_elements}} e ON e.course_id = r.course_id
    JOIN dim_learning_elements d ON d.element_id = e.element_id
    WHERE NOT EXISTS (
        FROM fact_student_progress f
        WHERE f.student_id = r.student_id AND f.element_id = e.element_id AND f.is_completed
    )
)
SELECT registration_id, student_id, course_id,
       arg_min(element_id, course_position) AS next_element_id,
       arg_min(element_id, course_position) FILTER (is_required) AS next_required_id,
       count(element_id) AS remaining
FROM dim_course_registrations
LEFT JOIN to_do USING (registration_id)
WHERE completion_date IS NULL
GROUP BY ALL
