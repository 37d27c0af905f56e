-- The unique keys that several stored or incoming rows hold.
WITH feed AS (SELECT DISTINCT * FROM dimension_feed),
holders (table_name, key_text, feed_id) AS (
    SELECT 'dim_topics', topic_name, feed_id FROM feed WHERE record_type = 'topic'
    UNION ALL
    SELECT 'dim_topics', topic_name, NULL FROM dim_topics
    UNION ALL
    SELECT 'dim_students', email, feed_id FROM feed WHERE record_type = 'student'
    UNION ALL
    SELECT 'dim_students', email, NULL FROM dim_students
    UNION ALL
    SELECT 'dim_course_registrations', student_id || ':' || course_id, feed_id
    FROM feed WHERE record_type = 'registration'
    UNION ALL
    SELECT 'dim_course_registrations', student_id || ':' || course_id, NULL
    FROM dim_course_registrations
)
SELECT table_name, key_text, count(*) - count(feed_id) AS stored_rows,
       count(feed_id) AS incoming_rows, min(feed_id) AS first_feed_id
FROM holders
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
