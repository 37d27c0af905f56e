-- The share of each sign-up month's students who are active in each later month.
WITH members AS (
    SELECT student_id, date_trunc('month', registration_date)::DATE AS signup_month,
           count(*) OVER (PARTITION BY date_trunc('month', registration_date)) AS cohort_size
    FROM dim_students
)
SELECT signup_month, date_diff('month', signup_month, start_time::DATE)::INTEGER AS month_offset,
       cohort_size, count(DISTINCT student_id) AS active_students,
       count(DISTINCT student_id) / cohort_size AS retention
FROM fact_student_progress
JOIN members USING (student_id)
WHERE start_time >= signup_month
GROUP BY signup_month, month_offset, cohort_size
