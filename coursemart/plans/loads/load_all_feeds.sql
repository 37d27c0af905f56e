-- By how many rows both feeds grow each table. Outlines may use the topics of the same run.
WITH topics AS {{load_topics}},
accepted AS (
    SELECT feed_id FROM dimension_feed WHERE record_type = 'course'
    EXCEPT SELECT feed_id FROM {{outline_faults}}
    EXCEPT SELECT feed_id FROM {{outline_lessons}} ANTI JOIN topics USING (topic_name)
), growth (table_name, rows_before, rows_added) AS (
    SELECT 'dim_element_types', count(*), 0 FROM dim_element_types
    UNION ALL
    SELECT 'dim_topics', (SELECT count(*) FROM dim_topics), count(*) FROM topics WHERE is_new
    UNION ALL
    SELECT 'dim_students', (SELECT count(*) FROM dim_students), count(student_id)
    FROM {{load_students}}
    UNION ALL
    SELECT 'dim_courses', (SELECT count(*) FROM dim_courses), count(*) FROM accepted
    UNION ALL
    SELECT 'dim_modules', (SELECT count(*) FROM dim_modules), count(*)
    FROM accepted JOIN {{outline_modules}} USING (feed_id)
    UNION ALL
    SELECT 'dim_lessons', (SELECT count(*) FROM dim_lessons), count(*)
    FROM accepted JOIN {{outline_lessons}} USING (feed_id)
    UNION ALL
    SELECT 'dim_learning_elements', (SELECT count(*) FROM dim_learning_elements), count(*)
    FROM accepted JOIN {{outline_elements}} USING (feed_id)
    UNION ALL
    SELECT 'dim_course_registrations', (SELECT count(*) FROM dim_course_registrations),
           count(registration_id)
    FROM {{load_registrations}}
    UNION ALL
    SELECT 'fact_student_progress', (SELECT count(*) FROM fact_student_progress), count(*)
    FROM {{build_progress_fact}}
)
SELECT *, rows_before + rows_added AS rows_after FROM growth
