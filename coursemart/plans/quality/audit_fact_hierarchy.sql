-- The copied ids of attempts that differ from the catalog's.
SELECT * FROM (
    SELECT f.progress_id, unnest(['lesson_id', 'module_id', 'course_id']) AS column_name,
           f.element_id,
           unnest([f.lesson_id, f.module_id, f.course_id]) AS stored_id,
           unnest([e.lesson_id, l.module_id, m.course_id]) AS catalog_id
    FROM fact_student_progress f
    LEFT JOIN dim_learning_elements e ON e.element_id = f.element_id
    LEFT JOIN dim_lessons l ON l.lesson_id = e.lesson_id
    LEFT JOIN dim_modules m ON m.module_id = l.module_id
)
WHERE stored_id IS DISTINCT FROM catalog_id
