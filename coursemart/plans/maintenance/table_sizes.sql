-- The number of rows of each exported table.
SELECT 'dim_element_types' AS table_name, count(*) AS row_count FROM dim_element_types
UNION ALL SELECT 'dim_topics', count(*) FROM dim_topics
UNION ALL SELECT 'dim_students', count(*) FROM dim_students
UNION ALL SELECT 'dim_courses', count(*) FROM dim_courses
UNION ALL SELECT 'dim_modules', count(*) FROM dim_modules
UNION ALL SELECT 'dim_lessons', count(*) FROM dim_lessons
UNION ALL SELECT 'dim_learning_elements', count(*) FROM dim_learning_elements
UNION ALL SELECT 'dim_course_registrations', count(*) FROM dim_course_registrations
UNION ALL SELECT 'fact_student_progress', count(*) FROM fact_student_progress
