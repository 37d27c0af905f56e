-- Distinct students and rank of every topic, per enrollment year.
SELECT *, rank() OVER (PARTITION BY reg_year ORDER BY student_count DESC)::INTEGER AS topic_rank
FROM (
    SELECT year(registration_date)::INTEGER AS reg_year, topic_id,
           count(DISTINCT student_id) AS student_count
    FROM fact_student_progress
    JOIN dim_course_registrations USING (student_id, course_id)
    JOIN dim_lessons USING (lesson_id)
    GROUP BY ALL
)
