-- Attempts, active students and enrollments for every day from 2020 to 2023.
WITH days AS (
    SELECT range::DATE AS full_date FROM range(DATE '2020-01-01', DATE '2024-01-01', INTERVAL 1 DAY)
), visits AS (
    SELECT start_time::DATE AS visit_day, student_id, count(*) AS attempts
    FROM fact_student_progress
    GROUP BY ALL
)
SELECT full_date, isodow(full_date) >= 6 AS is_weekend,
       coalesce(sum(attempts) FILTER (visit_day = full_date), 0)::BIGINT AS attempts,
       count(*) FILTER (visit_day = full_date) AS active_students,
       count(DISTINCT student_id) AS active_students_7d,
       (SELECT count(*) FROM dim_course_registrations WHERE registration_date::DATE = full_date)
           AS enrollments
FROM days
LEFT JOIN visits ON visit_day BETWEEN full_date - 6 AND full_date
GROUP BY full_date
