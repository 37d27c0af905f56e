-- The size of every course, and how many of its elements have been taken.
SELECT c.course_id,
       count(DISTINCT m.module_id) AS module_count,
       count(DISTINCT l.lesson_id) AS lesson_count,
       count(e.element_id) AS element_count,
       count(*) FILTER (e.is_required) AS required_count,
       count(*) FILTER (e.element_id IN (SELECT element_id FROM fact_student_progress))
           AS taken_count
FROM dim_courses c
LEFT JOIN dim_modules m ON m.course_id = c.course_id
LEFT JOIN dim_lessons l ON l.module_id = m.module_id
LEFT JOIN dim_learning_elements e ON e.lesson_id = l.lesson_id
GROUP BY c.course_id
