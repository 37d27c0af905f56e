-- The elements that each student completed in stored or uploaded attempts.
SELECT student_id, list_sort(list(DISTINCT element_id)) AS element_ids,
       count(DISTINCT element_id) - count(DISTINCT element_id) FILTER (was_stored) AS added_count
FROM (
    SELECT student_id, element_id, true AS was_stored FROM fact_student_progress WHERE is_completed
    UNION ALL
    SELECT student_id, element_id, false FROM attempt_feed WHERE is_completed
)
WHERE student_id IS NOT NULL AND element_id IS NOT NULL
GROUP BY student_id
