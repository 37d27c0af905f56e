-- The incoming texts that are too long. Ids and times, as text, are always short enough.
SELECT record_id AS feed_id, entry_path, column_name, length(value)::INTEGER AS actual_length,
       CASE WHEN column_name IN ('first_name', 'last_name') THEN 100
            WHEN column_name = 'type_name' THEN 50
            ELSE 255 END AS max_length
FROM (
    SELECT record_id, entry_path, column_name, value FROM {{required_values}}
    UNION
    SELECT feed_id, '', 'parent_name', parent_name FROM dimension_feed WHERE record_type = 'topic'
)
WHERE actual_length > max_length
