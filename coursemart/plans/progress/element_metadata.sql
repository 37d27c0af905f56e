-- Type, topic and difficulty of every element.
SELECT element_id, type_name, topic_name, difficulty_level
FROM dim_learning_elements
LEFT JOIN dim_element_types ON type_id = element_type_id
LEFT JOIN dim_lessons USING (lesson_id)
LEFT JOIN dim_topics USING (topic_id)
