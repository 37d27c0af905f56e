-- The tables before and after the topics are emptied, with their dependents, and reloaded.
SELECT table_name, row_count AS rows_before, dependent OR table_name = 'dim_topics' AS emptied,
       if(dependent, 0, row_count) AS rows_after
FROM (
    SELECT *, table_name IN ('dim_lessons', 'dim_learning_elements', 'fact_student_progress')
               AS dependent
    FROM {{table_sizes}}
)
