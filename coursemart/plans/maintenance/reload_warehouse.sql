-- What remains of each export once bad rows, and all rows that depend on them, are rejected.
WITH RECURSIVE bad_topics AS (
    SELECT topic_id FROM dim_topics
    WHERE length(topic_name) > 255 OR parent_topic_id NOT IN (SELECT topic_id FROM dim_topics)
       OR topic_id NOT IN (SELECT min(topic_id) FROM dim_topics GROUP BY topic_name)
    UNION
    SELECT t.topic_id FROM dim_topics t JOIN bad_topics b ON b.topic_id = t.parent_topic_id
), topics AS (
    FROM dim_topics ANTI JOIN bad_topics USING (topic_id)
), kinds AS (
    FROM dim_element_types WHERE length(type_name) <= 50 AND coalesce(length(description), 0) <= 255
      AND type_id IN (SELECT min(type_id) FROM dim_element_types GROUP BY type_name)
), students AS (
    FROM dim_students
    WHERE length(first_name) <= 100 AND length(last_name) <= 100 AND length(email) <= 255
      AND student_id IN (SELECT min(student_id) FROM dim_students GROUP BY email)
), courses AS (
    FROM dim_courses WHERE length(course_name) <= 255
), modules AS (
    FROM dim_modules SEMI JOIN courses USING (course_id) WHERE length(module_name) <= 255
), lessons AS (
    FROM dim_lessons SEMI JOIN modules USING (module_id) SEMI JOIN topics USING (topic_id)
    WHERE length(lesson_name) <= 255
), elements AS (
    FROM dim_learning_elements
    SEMI JOIN lessons USING (lesson_id) SEMI JOIN kinds ON type_id = element_type_id
    WHERE length(title) <= 255 AND coalesce(difficulty_level, 1) BETWEEN 1 AND 5
), registrations AS (
    FROM dim_course_registrations
    SEMI JOIN students USING (student_id) SEMI JOIN courses USING (course_id)
    WHERE registration_id IN (
        SELECT min(registration_id) FROM dim_course_registrations GROUP BY student_id, course_id)
), attempts AS (
    FROM fact_student_progress
    SEMI JOIN students USING (student_id) SEMI JOIN courses USING (course_id)
    SEMI JOIN modules USING (module_id) SEMI JOIN lessons USING (lesson_id)
    SEMI JOIN elements USING (element_id)
), loaded (table_name, id, null_count) AS (
    SELECT 'dim_dates', range, 0 FROM range(1, 1462)
    UNION ALL SELECT 'dim_element_types', type_id, (description IS NULL)::INTEGER FROM kinds
    UNION ALL SELECT 'dim_topics', topic_id,
        list_sum([description IS NULL, parent_topic_id IS NULL]::INTEGER[]) FROM topics
    UNION ALL SELECT 'dim_students', student_id, (last_login IS NULL)::INTEGER FROM students
    UNION ALL SELECT 'dim_courses', course_id,
        list_sum([description IS NULL, is_active IS NULL]::INTEGER[]) FROM courses
    UNION ALL SELECT 'dim_modules', module_id, 0 FROM modules
    UNION ALL SELECT 'dim_lessons', lesson_id, 0 FROM lessons
    UNION ALL SELECT 'dim_learning_elements', element_id,
        list_sum([difficulty_level IS NULL, is_required IS NULL, content_url IS NULL]::INTEGER[])
        FROM elements
    UNION ALL SELECT 'dim_course_registrations', registration_id,
        list_sum([completion_date IS NULL, is_active IS NULL]::INTEGER[]) FROM registrations
    UNION ALL SELECT 'fact_student_progress', progress_id,
        list_sum([end_time IS NULL, duration_seconds IS NULL, score IS NULL, is_completed IS NULL,
                  is_required IS NULL]::INTEGER[]) FROM attempts
)
SELECT table_name, count(id) AS loaded_rows, row_count - count(id) AS rejected_rows,
       min(id) AS min_id, max(id) AS max_id, coalesce(sum(null_count), 0)::BIGINT AS null_values
FROM (FROM {{table_sizes}} UNION ALL SELECT 'dim_dates', 1461)
LEFT JOIN loaded USING (table_name)
GROUP BY table_name, row_count
