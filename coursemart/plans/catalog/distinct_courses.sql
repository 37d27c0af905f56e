-- The courses in which a hard Hadoop element was taken, by its lowest student's latest attempt.
WITH witnesses AS (
    SELECT element_id, course_id
    FROM fact_student_progress
    QUALIFY row_number() OVER (
        PARTITION BY element_id ORDER BY student_id, start_time DESC, progress_id DESC
    ) = 1
)
SELECT course_id, count(*) AS element_count, max(difficulty_level) AS max_difficulty
FROM witnesses
JOIN dim_learning_elements USING (element_id)
JOIN dim_lessons USING (lesson_id)
JOIN dim_topics USING (topic_id)
WHERE topic_name = 'Hadoop' AND difficulty_level > 3
GROUP BY course_id
