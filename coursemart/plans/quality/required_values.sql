-- Every required value of every incoming row, as text.
WITH feed AS (SELECT DISTINCT * FROM dimension_feed)
SELECT 'fact_student_progress' AS table_name, attempt_id AS record_id, '' AS entry_path,
       unnest(['student_id', 'element_id', 'start_time']) AS column_name,
       unnest([student_id::VARCHAR, element_id::VARCHAR, start_time::VARCHAR]) AS value
FROM (SELECT DISTINCT * FROM attempt_feed)
UNION ALL
SELECT 'dim_topics', feed_id, '', 'topic_name', topic_name
FROM feed WHERE record_type = 'topic'
UNION ALL
SELECT 'dim_students', feed_id, '',
       unnest(['first_name', 'last_name', 'email', 'registration_date']),
       unnest([first_name, last_name, email, registration_date::VARCHAR])
FROM feed WHERE record_type = 'student'
UNION ALL
SELECT 'dim_course_registrations', feed_id, '',
       unnest(['student_id', 'course_id', 'registration_date']),
       unnest([student_id::VARCHAR, course_id::VARCHAR, registration_date::VARCHAR])
FROM feed WHERE record_type = 'registration'
UNION ALL
SELECT 'dim_courses', feed_id, '',
       unnest(['course_name', 'creation_date']), unnest([course_name, creation_date::VARCHAR])
FROM feed WHERE record_type = 'course'
UNION ALL
SELECT 'dim_modules', feed_id, module_order::VARCHAR, 'module_name', module_name
FROM {{outline_modules}}
UNION ALL
SELECT 'dim_lessons', feed_id, concat_ws('.', module_order, lesson_order),
       unnest(['lesson_name', 'topic_name']), unnest([lesson_name, topic_name])
FROM {{outline_lessons}}
UNION ALL
SELECT 'dim_learning_elements', feed_id, concat_ws('.', module_order, lesson_order, element_order),
       unnest(['title', 'type_name']), unnest([title, type_name])
FROM {{outline_elements}}
