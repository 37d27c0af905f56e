-- The flagship report over stored and uploaded attempts, beside that over the stored ones.
WITH attempts AS (
    SELECT * FROM fact_student_progress
    UNION ALL BY NAME
    SELECT * FROM {{build_progress_fact}}
), afresh AS (
    SELECT year(registration_date)::INTEGER AS reg_year,
           month(registration_date)::INTEGER AS reg_month,
           lesson_id,
           max(duration_seconds) AS max_duration
    FROM attempts
    JOIN {{hard_videos}} USING (element_id)
    JOIN {{hadoop_lessons}} USING (lesson_id)
    JOIN dim_course_registrations USING (student_id, course_id)
    GROUP BY ALL
)
SELECT reg_year, reg_month, lesson_id, earlier.max_duration AS previous_max, afresh.max_duration,
       CASE WHEN earlier.lesson_id IS NULL THEN 'inserted'
            WHEN earlier.max_duration IS DISTINCT FROM afresh.max_duration THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM afresh
LEFT JOIN {{cohort_max_duration}} earlier USING (reg_year, reg_month, lesson_id)
