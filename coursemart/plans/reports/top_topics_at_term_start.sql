-- The topics with the most students among the enrollments of 2022.
SELECT topic_id, topic_name
FROM {{topic_student_counts}}
JOIN dim_topics USING (topic_id)
WHERE reg_year = 2022 AND topic_rank = 1
