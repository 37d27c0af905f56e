-- The hard Hadoop elements of the store, with the course in their lowest student's record.
WITH first_takers AS (
    SELECT element_id, min(student_id) AS student_id
    FROM {{index_members}}
    WHERE family = 'students_by_element'
    GROUP BY element_id
)
SELECT course_id, element_id, difficulty_level,
       concat('Course ', course_id, ' (element ', element_id,
              ', difficulty ', difficulty_level, ')') AS line
FROM {{kv_import_elements}}
JOIN first_takers USING (element_id)
LEFT JOIN {{kv_import_progress}} USING (student_id, element_id)
WHERE topic_name = 'Hadoop' AND difficulty_level > 3
