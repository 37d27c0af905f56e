-- The modules of the feed's course outlines.
SELECT feed_id, generate_subscripts(modules, 1)::INTEGER AS module_order,
       unnest(modules, max_depth := 2)
FROM (SELECT DISTINCT * FROM dimension_feed WHERE record_type = 'course')
