-- The attempts at tests that have a score from 0 to 100.
SELECT f.*, difficulty_level
FROM fact_student_progress f
JOIN dim_learning_elements USING (element_id)
JOIN dim_element_types ON type_id = element_type_id
WHERE type_name = 'test' AND score BETWEEN 0 AND 100
