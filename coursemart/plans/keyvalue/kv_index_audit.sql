-- The differences between the set indexes and what the progress hashes require of them.
WITH records AS {{kv_import_progress}},
present AS {{index_members}},
required AS (
    SELECT 'students_by_element' AS family, student_id, element_id FROM records
    UNION ALL
    SELECT 'completed', student_id, element_id FROM records WHERE completed
)
SELECT *, 'add' AS repair FROM (FROM required EXCEPT FROM present)
UNION ALL
SELECT *, 'remove' FROM (FROM present EXCEPT FROM required)
