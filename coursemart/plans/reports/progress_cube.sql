-- Progress for every subset of year, difficulty, topic and element type.
SELECT grouping(start_year, difficulty_level, topic_id, element_type_id)::INTEGER AS rolled_up,
       start_year, difficulty_level, topic_id, element_type_id,
       count(*) AS attempts,
       count(DISTINCT student_id) AS students,
       count(*) FILTER (is_completed) AS completed,
       sum(duration_seconds)::BIGINT AS total_seconds,
       max(duration_seconds) AS max_duration
FROM (SELECT *, year(start_time)::INTEGER AS start_year FROM fact_student_progress)
JOIN dim_lessons USING (lesson_id)
JOIN dim_learning_elements USING (element_id)
GROUP BY CUBE (start_year, difficulty_level, topic_id, element_type_id)
HAVING count(*) > 0
