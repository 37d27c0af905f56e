-- The overlap of every two courses that share a student.
WITH sized AS (
    SELECT student_id, course_id, count(*) OVER (PARTITION BY course_id) AS students
    FROM dim_course_registrations
)
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS shared_students,
       a.students AS students_a, b.students AS students_b,
       count(*) / (a.students + b.students - count(*)) AS overlap
FROM sized a
JOIN sized b ON a.student_id = b.student_id AND a.course_id < b.course_id
GROUP BY a.course_id, b.course_id, a.students, b.students
