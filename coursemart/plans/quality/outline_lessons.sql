-- The lessons of the feed's course outlines.
SELECT feed_id, module_order, generate_subscripts(lessons, 1)::INTEGER AS lesson_order,
       unnest(lessons, max_depth := 2)
FROM {{outline_modules}}
