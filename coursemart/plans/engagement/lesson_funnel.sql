-- How many enrolled students visit, reach and stop at each lesson.
WITH lessons AS (
    SELECT lesson_id, course_id,
           row_number() OVER (
               PARTITION BY course_id ORDER BY module_order, module_id, lesson_order, lesson_id
           )::INTEGER AS lesson_position
    FROM dim_lessons
    JOIN dim_modules USING (module_id)
), visits AS (
    SELECT DISTINCT f.student_id, l.*
    FROM fact_student_progress f
    JOIN lessons l ON l.lesson_id = f.lesson_id
    JOIN dim_course_registrations r ON r.student_id = f.student_id AND r.course_id = l.course_id
), stops AS (
    SELECT student_id, course_id, max(lesson_position) AS furthest FROM visits GROUP BY ALL
)
SELECT l.lesson_id, l.course_id, l.lesson_position,
       (SELECT count(*) FROM visits v WHERE v.lesson_id = l.lesson_id) AS visited,
       count(*) FILTER (furthest >= l.lesson_position) AS reached,
       count(*) FILTER (furthest = l.lesson_position) AS stopped
FROM lessons l
LEFT JOIN stops s ON s.course_id = l.course_id
GROUP BY l.lesson_id, l.course_id, l.lesson_position
