-- The elements of the feed's course outlines.
SELECT feed_id, module_order, lesson_order,
       generate_subscripts(elements, 1)::INTEGER AS element_order,
       unnest(elements, max_depth := 2)
FROM {{outline_lessons}}
