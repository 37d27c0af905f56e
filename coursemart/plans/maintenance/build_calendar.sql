-- Every day of 2020 to 2023, and of all years up to the first and the last attempt.
WITH span AS (
    SELECT make_date(least(min(year(start_time)), 2020), 1, 1) AS first_day,
           make_date(greatest(max(year(start_time)), 2023), 12, 31) AS last_day
    FROM fact_student_progress
)
SELECT row_number() OVER (ORDER BY d) AS date_id, d AS full_date,
       isodow(d)::INTEGER AS day_of_week, dayname(d) AS day_name,
       day(d)::INTEGER AS day_of_month, dayofyear(d)::INTEGER AS day_of_year,
       week(d)::INTEGER AS week_of_year, month(d)::INTEGER AS month_number,
       monthname(d) AS month_name, quarter(d)::INTEGER AS quarter, year(d)::INTEGER AS year,
       isodow(d) >= 6 AS is_weekend
FROM (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS d FROM span)
