-- The stored enrollments, and those that the batch load would add.
SELECT * EXCLUDE (registration_id), NULL::BIGINT AS feed_id FROM dim_course_registrations
UNION
SELECT student_id, course_id, registration_date, completion_date, completion_date IS NULL, feed_id
FROM dimension_feed
WHERE feed_id IN (SELECT feed_id FROM {{load_registrations}} WHERE outcome = 'loaded')
