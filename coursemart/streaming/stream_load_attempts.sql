-- The outcome of every uploaded attempt. Only loaded ones have the columns of a fact row.
SELECT j.attempt_id, j.outcome, j.student_id, j.element_id, j.start_time,
       f.lesson_id, f.module_id, f.course_id, f.duration_seconds, f.score
FROM {{judged_attempts}} j
LEFT JOIN {{build_progress_fact}} f ON f.attempt_id = j.attempt_id
