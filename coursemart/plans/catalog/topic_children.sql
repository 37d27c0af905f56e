-- The direct subtopics of every topic, with their numbers of lessons.
SELECT p.topic_id AS parent_topic_id, p.topic_name AS parent_name, t.topic_id, t.topic_name,
       count(l.lesson_id) AS lessons
FROM dim_topics p
JOIN dim_topics t ON t.parent_topic_id = p.topic_id
LEFT JOIN dim_lessons l ON l.topic_id = t.topic_id
GROUP BY ALL
