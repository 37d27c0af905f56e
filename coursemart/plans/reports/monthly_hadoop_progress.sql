-- Hadoop videos and tests of difficulty 2 to 4 in 2022, month by month.
SELECT date_trunc('month', start_time)::DATE AS start_month, topic_name, type_name,
       count(*) AS attempts,
       count(DISTINCT student_id) AS students,
       count(*) FILTER (is_completed) AS completed,
       sum(duration_seconds)::BIGINT AS total_seconds,
       avg(score) AS avg_score
FROM fact_student_progress
JOIN {{hadoop_lessons}} USING (lesson_id)
JOIN dim_learning_elements USING (element_id)
JOIN dim_element_types ON type_id = element_type_id
WHERE year(start_time) = 2022
  AND difficulty_level BETWEEN 2 AND 4
  AND type_name IN ('video', 'test')
GROUP BY ALL
