-- The fact table as it is.
SELECT * FROM fact_student_progress
