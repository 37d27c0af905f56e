-- The moves between different lessons of a course, and their shares.
SELECT course_id, from_lesson_id, to_lesson_id,
       count(*) AS moves,
       count(DISTINCT student_id) AS students,
       count(*) / sum(count(*)) OVER (PARTITION BY course_id, from_lesson_id) AS move_share
FROM (
    SELECT student_id, course_id, lesson_id AS to_lesson_id,
           lag(lesson_id) OVER (
               PARTITION BY student_id, course_id ORDER BY start_time, progress_id
           ) AS from_lesson_id
    FROM fact_student_progress
)
WHERE from_lesson_id <> to_lesson_id
GROUP BY course_id, from_lesson_id, to_lesson_id
