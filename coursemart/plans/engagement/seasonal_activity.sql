-- Attempts and students by month of the year and day of the week.
SELECT quarter(start_time)::INTEGER AS quarter, monthname(start_time) AS month_name,
       dayname(start_time) AS day_name, isodow(start_time) >= 6 AS is_weekend,
       count(*) AS attempts, count(DISTINCT student_id) AS students
FROM fact_student_progress
GROUP BY ALL
