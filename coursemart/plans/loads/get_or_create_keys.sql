-- The topic id of every incoming lesson, with new ids in order of first appearance.
WITH incoming AS {{outline_lessons}},
missing AS (
    SELECT topic_name,
           row_number() OVER (ORDER BY min([feed_id, module_order, lesson_order]))
               + (SELECT coalesce(max(topic_id), 0) FROM dim_topics) AS new_id
    FROM incoming
    WHERE length(topic_name) <= 255 AND topic_name NOT IN (SELECT topic_name FROM dim_topics)
    GROUP BY topic_name
)
SELECT feed_id, module_order, lesson_order, topic_name, coalesce(topic_id, new_id) AS topic_id,
       new_id IS NOT NULL AS created
FROM incoming
LEFT JOIN dim_topics USING (topic_name)
LEFT JOIN missing USING (topic_name)
