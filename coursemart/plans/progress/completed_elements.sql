-- The completed elements of every student.
SELECT student_id, list_sort(list(DISTINCT element_id)) AS element_ids,
       count(DISTINCT element_id) AS element_count
FROM fact_student_progress
WHERE is_completed
GROUP BY student_id
