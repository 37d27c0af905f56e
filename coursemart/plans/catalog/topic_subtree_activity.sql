-- The activity of every topic together with all topics below it.
SELECT a.ancestor_id AS topic_id,
       count(DISTINCT a.topic_id) AS subtree_topics,
       count(f.progress_id) FILTER (a.distance = 0) AS own_attempts,
       count(f.progress_id) AS attempts,
       count(DISTINCT f.student_id) AS students
FROM {{topic_ancestors}} a
LEFT JOIN dim_lessons l ON l.topic_id = a.topic_id
LEFT JOIN fact_student_progress f ON f.lesson_id = l.lesson_id
GROUP BY a.ancestor_id
