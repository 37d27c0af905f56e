-- Every topic with each of its ancestors. A walk ends where it would repeat itself.
WITH RECURSIVE walks AS (
    SELECT topic_id, topic_id AS ancestor_id, parent_topic_id AS next_id, [topic_id] AS seen
    FROM dim_topics
    UNION ALL
    SELECT w.topic_id, t.topic_id, t.parent_topic_id, list_append(w.seen, t.topic_id)
    FROM walks w
    JOIN dim_topics t ON t.topic_id = w.next_id
    WHERE NOT list_contains(w.seen, t.topic_id)
)
SELECT w.topic_id, w.ancestor_id, t.topic_name AS ancestor_name,
       (len(w.seen) - 1)::INTEGER AS distance,
       w.ancestor_id IN (SELECT topic_id FROM walks WHERE next_id = topic_id) AS in_loop
FROM walks w
JOIN dim_topics t ON t.topic_id = w.ancestor_id
