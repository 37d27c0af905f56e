-- The videos of difficulty above 3.
SELECT element_id
FROM dim_learning_elements
JOIN dim_element_types ON type_id = element_type_id
WHERE type_name = 'video' AND difficulty_level > 3
