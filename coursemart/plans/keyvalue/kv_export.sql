-- The warehouse as the seven key families of the progress store.
WITH strings AS (
    SELECT 'student_reg_date:' || student_id AS store_key, reg_date AS text_value
    FROM {{registration_dates_at_term_start}}
    UNION ALL
    SELECT unnest(['element_type:', 'element_topic:', 'element_difficulty:']) || element_id,
           unnest([type_name, topic_name, difficulty_level::VARCHAR])
    FROM {{element_metadata}}
)
SELECT store_key, 'string' AS kind, text_value FROM strings WHERE text_value IS NOT NULL
UNION ALL BY NAME
SELECT 'progress:' || student_id || ':' || element_id AS store_key, 'hash' AS kind,
       list_filter([
           {field_name: 'course_id', field_value: course_id::VARCHAR},
           {field_name: 'module_id', field_value: module_id::VARCHAR},
           {field_name: 'lesson_id', field_value: lesson_id::VARCHAR},
           {field_name: 'topic_id', field_value: topic_id::VARCHAR},
           {field_name: 'duration_seconds', field_value: duration_seconds::VARCHAR},
           {field_name: 'score', field_value: score::VARCHAR},
           {field_name: 'completed', field_value: completed::VARCHAR}
       ], lambda field: field.field_value IS NOT NULL) AS hash_fields
FROM {{progress_state}}
UNION ALL BY NAME
SELECT 'completed:' || student_id AS store_key, 'set' AS kind, element_ids::VARCHAR[] AS members
FROM {{completed_elements}}
UNION ALL BY NAME
SELECT 'students_by_element:' || element_id AS store_key, 'set' AS kind,
       student_ids::VARCHAR[] AS members
FROM {{students_by_element}}
