-- The top ten places of each course by the sum of best test scores.
WITH best AS (
    SELECT course_id, student_id, element_id, max(score) AS score
    FROM {{scored_tests}}
    JOIN dim_course_registrations USING (student_id, course_id)
    GROUP BY ALL
)
SELECT course_id, student_id, count(*) AS tests, sum(score)::DECIMAL(18, 2) AS points,
       rank() OVER (PARTITION BY course_id ORDER BY sum(score) DESC)::INTEGER AS place
FROM best
GROUP BY course_id, student_id
QUALIFY place <= 10
