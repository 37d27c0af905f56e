-- The five defaulted flags of the incoming rows.
SELECT 'fact_student_progress' AS table_name, attempt_id AS record_id, '' AS entry_path,
       'is_completed' AS column_name, is_completed AS flag_value
FROM attempt_feed
UNION
SELECT 'fact_student_progress', attempt_id, '', 'is_required', false FROM attempt_feed
UNION
SELECT 'dim_courses', feed_id, '', 'is_active', true
FROM dimension_feed WHERE record_type = 'course'
UNION
SELECT 'dim_course_registrations', feed_id, '', 'is_active', true
FROM dimension_feed WHERE record_type = 'registration'
UNION
SELECT 'dim_learning_elements', feed_id, concat_ws('.', module_order, lesson_order, element_order),
       'is_required', is_required
FROM {{outline_elements}}
