-- The first account of each mailbox, with everything that the others had.
WITH owners AS (
    SELECT *, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                  AS mailbox,
           if(mailbox = '', student_id, min(student_id) OVER (PARTITION BY mailbox)) AS survivor
    FROM dim_students
), accounts AS (
    SELECT survivor, min_by(email, student_id) AS email, max(last_login) AS last_login,
           list(student_id ORDER BY student_id)[2:] AS merged_ids
    FROM owners GROUP BY ALL
), enrolled AS (
    SELECT survivor, list(id ORDER BY id) AS ids, count(completion) AS finished
    FROM (SELECT survivor, min(completion_date) AS completion,
                 first(registration_id ORDER BY r.registration_date, registration_id) AS id
          FROM dim_course_registrations r JOIN owners USING (student_id)
          GROUP BY survivor, course_id)
    GROUP BY ALL
), tried AS (
    SELECT survivor, count(*) AS n FROM fact_student_progress JOIN owners USING (student_id)
    GROUP BY ALL
)
SELECT survivor AS student_id, email, last_login, merged_ids, coalesce(ids, []) AS registration_ids,
       coalesce(finished, 0) AS finished, coalesce(n, 0) AS attempts
FROM accounts LEFT JOIN enrolled USING (survivor) LEFT JOIN tried USING (survivor)
