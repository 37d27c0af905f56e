-- Each account with the latest time that any of its rows names.
WITH enrolled AS (
    SELECT student_id, count(*) AS n, max(greatest(registration_date, completion_date)) AS seen
    FROM dim_course_registrations GROUP BY ALL
), tried AS (
    SELECT student_id, count(*) AS n, max(greatest(start_time, end_time)) AS seen
    FROM fact_student_progress GROUP BY ALL
)
SELECT student_id, greatest(registration_date, last_login, e.seen, t.seen) AS last_seen,
       last_seen < TIMESTAMP '2022-09-01' AS purged,
       coalesce(e.n, 0) AS enrollments_before, coalesce(t.n, 0) AS attempts_before,
       if(purged, 0, enrollments_before) AS enrollments_after,
       if(purged, 0, attempts_before) AS attempts_after
FROM dim_students LEFT JOIN enrolled e USING (student_id) LEFT JOIN tried t USING (student_id)
