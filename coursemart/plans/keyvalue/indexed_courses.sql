-- The course field of the progress record behind every entry of the index.
SELECT DISTINCT concat_ws(':', 'progress', student_id, element_id) AS store_key,
       student_id, element_id,
       list_filter(hash_fields, lambda f: f.field_name = 'course_id')[1].field_value AS value
FROM {{index_members}}
LEFT JOIN kv_dump d
    ON d.store_key = concat_ws(':', 'progress', student_id, element_id) AND d.kind = 'hash'
WHERE family = 'students_by_element'
