-- The score distribution of every test, with the means of students' first and best scores.
SELECT element_id, difficulty_level,
       count(*) AS attempts,
       count(DISTINCT student_id) AS students,
       avg(score) AS mean_score,
       median(score::DOUBLE) AS median_score,
       avg(score) FILTER (try_no = 1) AS mean_first_score,
       avg(best_score) FILTER (try_no = 1) AS mean_best_score
FROM (
    SELECT *, max(score) OVER (PARTITION BY student_id, element_id) AS best_score,
           row_number() OVER (
               PARTITION BY student_id, element_id ORDER BY start_time, progress_id
           ) AS try_no
    FROM {{scored_tests}}
)
GROUP BY ALL
