-- The longest attempt at a hard Hadoop video, per enrollment month and lesson.
SELECT year(registration_date)::INTEGER AS reg_year,
       month(registration_date)::INTEGER AS reg_month,
       lesson_id,
       max(duration_seconds) AS max_duration
FROM fact_student_progress
JOIN {{hard_videos}} USING (element_id)
JOIN {{hadoop_lessons}} USING (lesson_id)
JOIN dim_course_registrations USING (student_id, course_id)
GROUP BY ALL
ORDER BY ALL
