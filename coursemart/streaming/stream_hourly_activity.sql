-- The uploads that came within a day, per course and hour.
SELECT course_id, date_trunc('hour', start_time) AS hour_start, count(*) AS attempts,
       count(DISTINCT student_id) AS students, count(*) FILTER (is_completed) AS completed
FROM (SELECT DISTINCT * FROM attempt_feed)
JOIN {{element_paths}} USING (element_id)
WHERE received_at BETWEEN start_time AND start_time + INTERVAL 24 HOUR
GROUP BY ALL
