-- Who enrolled, started and finished, per course and enrollment month.
SELECT course_id, date_trunc('month', registration_date)::DATE AS reg_month,
       count(*) AS enrolled,
       count(active.student_id) AS started,
       count(completion_date) AS finished,
       count(completion_date) / count(*) AS completion_rate,
       median(completion_date::DATE - registration_date::DATE)::DOUBLE AS median_days
FROM dim_course_registrations
LEFT JOIN (SELECT DISTINCT student_id, course_id FROM fact_student_progress) active
    USING (student_id, course_id)
GROUP BY ALL
