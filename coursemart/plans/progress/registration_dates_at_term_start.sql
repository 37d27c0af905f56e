-- Every student's sign-up day, and whether it lies in 2022.
SELECT student_id, strftime(registration_date, '%Y-%m-%d') AS reg_date,
       year(registration_date) = 2022 AS signed_up_last_year
FROM dim_students
