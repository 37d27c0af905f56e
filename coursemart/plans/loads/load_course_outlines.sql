-- The elements of the valid outlines. New ids follow the feed's order and the lists' positions.
WITH accepted AS (
    SELECT feed_id FROM dimension_feed WHERE record_type = 'course'
    EXCEPT SELECT feed_id FROM {{outline_faults}}
    EXCEPT SELECT feed_id FROM {{outline_lessons}} ANTI JOIN dim_topics USING (topic_name)
), new_courses AS (
    SELECT feed_id, row_number() OVER (ORDER BY feed_id)
               + (SELECT coalesce(max(course_id), 0) FROM dim_courses) AS course_id
    FROM accepted
), new_modules AS (
    SELECT *, row_number() OVER (ORDER BY course_id, module_order)
               + (SELECT coalesce(max(module_id), 0) FROM dim_modules) AS module_id
    FROM new_courses JOIN {{outline_modules}} USING (feed_id)
), new_lessons AS (
    SELECT *, row_number() OVER (ORDER BY module_id, lesson_order)
               + (SELECT coalesce(max(lesson_id), 0) FROM dim_lessons) AS lesson_id
    FROM new_modules JOIN {{outline_lessons}} USING (feed_id, module_order)
)
SELECT feed_id, module_order, lesson_order, element_order, course_id, module_id, lesson_id,
       row_number() OVER (ORDER BY lesson_id, element_order)
           + (SELECT coalesce(max(element_id), 0) FROM dim_learning_elements) AS element_id,
       topic_id, type_id AS element_type_id, title, difficulty_level, is_required
FROM new_lessons
JOIN {{outline_elements}} USING (feed_id, module_order, lesson_order)
JOIN dim_topics USING (topic_name)
JOIN dim_element_types USING (type_name)
