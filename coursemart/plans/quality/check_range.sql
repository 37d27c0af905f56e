-- The stored and incoming elements whose difficulty lies outside 1 to 5.
SELECT 'stored' AS origin, element_id AS record_id, '' AS entry_path, difficulty_level
FROM dim_learning_elements
WHERE difficulty_level NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'incoming', feed_id, concat_ws('.', module_order, lesson_order, element_order),
       difficulty_level
FROM {{outline_elements}}
WHERE difficulty_level NOT BETWEEN 1 AND 5
