-- Activity on two named topics since 2022, per course.
SELECT topic_name, course_id, count(*) AS attempts, count(DISTINCT student_id) AS students,
       max(duration_seconds) AS max_duration
FROM fact_student_progress
JOIN dim_lessons USING (lesson_id)
JOIN dim_topics USING (topic_id)
WHERE topic_name IN ('Analyst''s toolbox', 'Hadoop') AND start_time >= TIMESTAMP '2022-01-01'
GROUP BY ALL
