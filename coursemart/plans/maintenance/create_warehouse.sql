-- A new warehouse has the rows of the exports, and no calendar yet.
SELECT * FROM {{table_sizes}}
UNION ALL
SELECT 'dim_dates', 0
