-- Who took, and who completed, each element.
SELECT element_id,
       list_sort(list(DISTINCT student_id)) AS student_ids,
       count(DISTINCT student_id) AS student_count,
       coalesce(list_sort(list(DISTINCT student_id) FILTER (is_completed)), [])
           AS completed_student_ids
FROM fact_student_progress
GROUP BY element_id
