-- The orphans of every foreign key. A column's name tells which table it refers to.
WITH pointers (table_name, column_name, value) AS (
    SELECT 'dim_topics', 'parent_topic_id', parent_topic_id FROM dim_topics
    UNION ALL
    SELECT 'dim_modules', 'course_id', course_id FROM dim_modules
    UNION ALL
    SELECT 'dim_lessons', unnest(['module_id', 'topic_id']), unnest([module_id, topic_id])
    FROM dim_lessons
    UNION ALL
    SELECT 'dim_learning_elements', unnest(['lesson_id', 'element_type_id']),
           unnest([lesson_id, element_type_id])
    FROM dim_learning_elements
    UNION ALL
    SELECT 'dim_course_registrations', unnest(['student_id', 'course_id']),
           unnest([student_id, course_id])
    FROM dim_course_registrations
    UNION ALL
    SELECT 'fact_student_progress',
           unnest(['student_id', 'course_id', 'module_id', 'lesson_id', 'element_id']),
           unnest([student_id, course_id, module_id, lesson_id, element_id])
    FROM fact_student_progress
    UNION ALL
    SELECT 'attempt_feed', unnest(['student_id', 'element_id']), unnest([student_id, element_id])
    FROM (SELECT DISTINCT * FROM attempt_feed)
    UNION ALL
    SELECT 'dimension_feed', unnest(['student_id', 'course_id']), unnest([student_id, course_id])
    FROM (SELECT DISTINCT * FROM dimension_feed WHERE record_type = 'registration')
), declared AS (
    SELECT column_name, referenced_table, unnest(children) AS table_name
    FROM (VALUES
        ('parent_topic_id', 'dim_topics', ['dim_topics']),
        ('topic_id', 'dim_topics', ['dim_lessons']),
        ('element_type_id', 'dim_element_types', ['dim_learning_elements']),
        ('student_id', 'dim_students',
         ['dim_course_registrations', 'fact_student_progress', 'attempt_feed', 'dimension_feed']),
        ('course_id', 'dim_courses',
         ['dim_modules', 'dim_course_registrations', 'fact_student_progress', 'dimension_feed']),
        ('module_id', 'dim_modules', ['dim_lessons', 'fact_student_progress']),
        ('lesson_id', 'dim_lessons', ['dim_learning_elements', 'fact_student_progress']),
        ('element_id', 'dim_learning_elements', ['fact_student_progress', 'attempt_feed'])
    ) AS keys (column_name, referenced_table, children)
), ids (referenced_table, id) AS (
    SELECT 'dim_topics', topic_id FROM dim_topics
    UNION ALL SELECT 'dim_element_types', type_id FROM dim_element_types
    UNION ALL SELECT 'dim_students', student_id FROM dim_students
    UNION ALL SELECT 'dim_courses', course_id FROM dim_courses
    UNION ALL SELECT 'dim_modules', module_id FROM dim_modules
    UNION ALL SELECT 'dim_lessons', lesson_id FROM dim_lessons
    UNION ALL SELECT 'dim_learning_elements', element_id FROM dim_learning_elements
)
SELECT table_name, column_name, declared.referenced_table,
       count(value) AS checked_rows,
       count(value) FILTER (id IS NULL) AS orphan_rows,
       count(DISTINCT value) FILTER (id IS NULL) AS orphan_values,
       min(value) FILTER (id IS NULL) AS min_orphan
FROM declared
LEFT JOIN pointers USING (table_name, column_name)
LEFT JOIN ids ON ids.referenced_table = declared.referenced_table AND id = value
GROUP BY ALL
