-- The lines of both standing reports.
SELECT 'cohort_max_duration' AS report, 0::BIGINT AS line_no,
       concat_ws(chr(9), 'reg_year', 'reg_month', 'lesson_id', 'max_duration') AS line
UNION ALL
SELECT 'cohort_max_duration', row_number() OVER (ORDER BY reg_year, reg_month, lesson_id),
       concat_ws(chr(9), reg_year, reg_month, lesson_id, coalesce(max_duration::VARCHAR, 'None'))
FROM {{cohort_max_duration}}
UNION ALL
SELECT 'top_topics_last_year', 0, concat_ws(chr(9), 'topic_id', 'topic_name')
UNION ALL
SELECT 'top_topics_last_year', row_number() OVER (ORDER BY topic_id),
       concat_ws(chr(9), topic_id, topic_name)
FROM {{top_topics_at_term_start}}
