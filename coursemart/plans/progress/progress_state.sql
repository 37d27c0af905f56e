-- The latest attempt of every student at every element.
SELECT student_id, element_id, course_id, f.module_id, lesson_id, topic_id, duration_seconds, score,
       is_completed AS completed
FROM fact_student_progress f
LEFT JOIN dim_lessons USING (lesson_id)
QUALIFY row_number() OVER (
    PARTITION BY student_id, element_id ORDER BY start_time DESC, progress_id DESC
) = 1
