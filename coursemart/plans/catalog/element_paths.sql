-- The elements that lead through a lesson to a module.
SELECT e.*, l.module_id, l.lesson_order, m.course_id, m.module_order
FROM dim_learning_elements e
JOIN dim_lessons l ON l.lesson_id = e.lesson_id
JOIN dim_modules m ON m.module_id = l.module_id
