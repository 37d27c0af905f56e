-- The elements that somebody has taken.
SELECT element_id, e.lesson_id, title, min(student_id) AS first_student_id,
       min(start_time) AS first_start
FROM dim_learning_elements e
JOIN fact_student_progress USING (element_id)
GROUP BY ALL
