-- Every course's elements in teaching order.
SELECT element_id, course_id, module_id, lesson_id, difficulty_level, element_type_id,
       row_number() OVER (
           PARTITION BY course_id
           ORDER BY module_order, module_id, lesson_order, lesson_id, element_order, element_id
       )::INTEGER AS course_position
FROM {{element_paths}}
