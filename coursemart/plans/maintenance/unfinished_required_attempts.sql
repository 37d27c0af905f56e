-- The required attempts that are marked as not completed.
SELECT course_id, end_time, progress_id, student_id, element_id
FROM fact_student_progress WHERE is_required AND NOT is_completed
