-- Every attempt with its element, type, lesson, topic and enrollment.
SELECT f.* EXCLUDE (module_id, end_time),
       e.title, y.type_name, e.difficulty_level,
       e.lesson_id AS element_lesson_id, e.is_required AS element_is_required,
       l.lesson_name, t.topic_id, t.topic_name, r.registration_date, r.completion_date
FROM fact_student_progress f
JOIN dim_course_registrations r ON r.student_id = f.student_id AND r.course_id = f.course_id
JOIN dim_learning_elements e ON e.element_id = f.element_id
JOIN dim_element_types y ON y.type_id = e.element_type_id
JOIN dim_lessons l ON l.lesson_id = f.lesson_id
JOIN dim_topics t ON t.topic_id = l.topic_id
