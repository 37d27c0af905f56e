-- The lessons whose own topic has Hadoop in its name, in any letter case.
SELECT lesson_id, topic_name
FROM dim_lessons
JOIN dim_topics USING (topic_id)
WHERE topic_name ILIKE '%hadoop%'
