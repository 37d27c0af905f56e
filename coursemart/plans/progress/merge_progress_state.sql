-- The latest stored attempts, merged with the latest uploaded ones.
WITH earlier AS (
    SELECT * FROM fact_student_progress
    QUALIFY row_number() OVER (
        PARTITION BY student_id, element_id ORDER BY start_time DESC, progress_id DESC
    ) = 1
), candidates AS (
    SELECT * FROM attempt_feed
    WHERE student_id IS NOT NULL AND element_id IS NOT NULL AND start_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_id, element_id ORDER BY start_time DESC, attempt_id DESC
    ) = 1
), compared AS (
    SELECT student_id, element_id, s AS old_row, c AS new_row,
           CASE WHEN s.start_time IS NULL THEN 'inserted'
                WHEN c.start_time IS NULL THEN 'untouched'
                WHEN c.start_time >= s.start_time THEN 'updated'
                ELSE 'stale' END AS merge_action,
           merge_action IN ('inserted', 'updated') AS replaced
    FROM earlier s
    FULL JOIN candidates c USING (student_id, element_id)
)
SELECT student_id, element_id,
       if(replaced, new_row.start_time, old_row.start_time) AS start_time,
       if(replaced, new_row.end_time, old_row.end_time) AS end_time,
       if(replaced, new_row.is_completed, old_row.is_completed) AS completed,
       merge_action
FROM compared
