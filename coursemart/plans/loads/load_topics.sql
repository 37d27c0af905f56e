-- All topics after the feed's topic records have been loaded.
WITH winners AS (
    SELECT feed_id, topic_name, parent_name, description
    FROM dimension_feed
    WHERE record_type = 'topic'
      AND length(topic_name) <= 255 AND coalesce(length(parent_name), 0) <= 255
      AND topic_name NOT IN (SELECT topic_name FROM dim_topics)
    QUALIFY row_number() OVER (PARTITION BY topic_name ORDER BY feed_id) = 1
), added AS (
    SELECT *, false AS implied FROM winners
    UNION ALL
    SELECT min(feed_id), parent_name, NULL, NULL, true
    FROM winners
    WHERE parent_name IS NOT NULL
      AND parent_name NOT IN (SELECT topic_name FROM dim_topics)
      AND parent_name NOT IN (SELECT topic_name FROM winners)
    GROUP BY parent_name
)
SELECT t.topic_name, t.topic_id, p.topic_name AS parent_name, t.description, false AS is_new
FROM dim_topics t
LEFT JOIN dim_topics p ON p.topic_id = t.parent_topic_id
UNION ALL
SELECT topic_name,
       row_number() OVER (ORDER BY implied, feed_id)
           + (SELECT coalesce(max(greatest(topic_id, parent_topic_id)), 0) FROM dim_topics),
       parent_name, description, true
FROM added
