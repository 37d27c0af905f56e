-- The outlines that are invalid for any reason but an unknown topic.
SELECT feed_id FROM dimension_feed
WHERE record_type = 'course' AND (creation_date IS NULL OR (length(course_name) <= 255) IS NOT TRUE)
UNION
SELECT feed_id FROM {{outline_modules}} WHERE (length(module_name) <= 255) IS NOT TRUE
UNION
SELECT feed_id FROM {{outline_lessons}} WHERE (length(lesson_name) <= 255) IS NOT TRUE
UNION
SELECT feed_id FROM {{outline_elements}} LEFT JOIN dim_element_types USING (type_name)
WHERE (length(title) <= 255) IS NOT TRUE OR type_id IS NULL OR difficulty_level NOT BETWEEN 1 AND 5
