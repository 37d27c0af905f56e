-- How far each enrollment has come through its course's elements.
SELECT r.registration_id, r.student_id, r.course_id,
       count(DISTINCT e.element_id) AS element_count,
       count(DISTINCT e.element_id) FILTER (e.is_required) AS required_count,
       count(DISTINCT e.element_id) FILTER (f.is_completed) AS completed_count,
       count(DISTINCT e.element_id) FILTER (f.is_completed AND e.is_required) AS required_completed,
       completed_count / nullif(element_count, 0) AS progress_share,
       coalesce(sum(f.duration_seconds), 0)::BIGINT AS total_seconds,
       max(f.start_time) AS last_start
FROM dim_course_registrations r
LEFT JOIN {{element_paths}} e ON e.course_id = r.course_id
LEFT JOIN fact_student_progress f ON f.student_id = r.student_id AND f.element_id = e.element_id
GROUP BY r.registration_id, r.student_id, r.course_id
