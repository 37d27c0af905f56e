-- Every attempt under each of its three units, with and without its student.
WITH places AS (
    SELECT unit_level, element_id, course_id, if(unit_level = 'course', NULL, p.module_id) AS module,
           if(unit_level = 'lesson', p.lesson_id, NULL) AS lesson,
           count(*) OVER (PARTITION BY unit_level, course_id, module, lesson) AS element_count
    FROM {{element_paths}} p, unnest(['course', 'module', 'lesson']) levels (unit_level)
)
SELECT unit_level, p.course_id, module AS module_id, lesson AS lesson_id, student_id, element_count,
       count(*) AS attempts, count(DISTINCT student_id) AS students,
       count(DISTINCT (student_id, element_id)) FILTER (is_completed) AS completed,
       completed / (students * element_count) AS completed_share,
       sum(duration_seconds)::BIGINT AS total_seconds
FROM fact_student_progress JOIN places p USING (element_id)
GROUP BY unit_level, p.course_id, module, lesson, element_count, ROLLUP (student_id)
