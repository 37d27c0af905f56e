-- The stored elements, the later rows that differ from them, and the attempts within each version.
WITH stored AS (
    SELECT element_id, lesson_id, element_type_id, difficulty_level, title, is_required
    FROM dim_learning_elements
), changed AS (
    SELECT element_id, lesson_id, element_type_id, difficulty_level, title, is_required
    FROM later_learning_elements WHERE updated_at IS NOT NULL
    EXCEPT FROM stored
), versions AS (
    SELECT element_id, (row_number() OVER by_age)::INTEGER AS version_no, valid_from,
           lead(valid_from) OVER by_age AS valid_to, * EXCLUDE (element_id, valid_from)
    FROM (SELECT *, NULL::TIMESTAMP AS valid_from FROM stored
          UNION
          SELECT changed.*, updated_at FROM changed JOIN later_learning_elements USING (element_id))
    WINDOW by_age AS (PARTITION BY element_id ORDER BY valid_from NULLS FIRST)
), tried AS (
    SELECT progress_id, element_id, student_id, start_time FROM fact_student_progress
    UNION
    SELECT progress_id, element_id, student_id, start_time
    FROM later_student_progress ANTI JOIN fact_student_progress USING (progress_id)
    WHERE start_time IS NOT NULL
)
SELECT v.*, count(progress_id) AS attempts, count(DISTINCT student_id) AS students
FROM versions v
LEFT JOIN tried t ON t.element_id = v.element_id
    AND coalesce(start_time >= valid_from, true) AND coalesce(start_time < valid_to, true)
GROUP BY ALL
