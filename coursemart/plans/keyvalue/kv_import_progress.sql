-- The progress hashes as typed rows.
WITH hashes AS (
    SELECT DISTINCT store_key, hash_fields
    FROM kv_dump
    WHERE kind = 'hash' AND regexp_full_match(store_key, 'progress(:[1-9][0-9]{0,17}){2}')
), wanted AS (
    SELECT *, unnest([
        'course_id', 'module_id', 'lesson_id', 'topic_id', 'duration_seconds', 'score', 'completed'
    ]) AS field
    FROM hashes
), found AS (
    SELECT store_key, field,
           list_filter(hash_fields, lambda f: f.field_name = field)[1].field_value AS raw
    FROM wanted
), checked AS (
    SELECT *, CASE field
        WHEN 'duration_seconds'
            THEN regexp_full_match(raw, '-?[0-9]+') AND try_cast(raw AS INTEGER) IS NOT NULL
        WHEN 'score'
            THEN regexp_full_match(raw, '-?[0-9]+([.][0-9]+)?')
                 AND coalesce(abs(try_cast(raw AS DECIMAL(18, 2))) <= 999.99, false)
        WHEN 'completed' THEN raw IN ('true', 'false')
        ELSE regexp_full_match(raw, '[1-9][0-9]{0,17}') END AS fits
    FROM found
)
SELECT split_part(store_key, ':', 2)::BIGINT AS student_id,
       split_part(store_key, ':', 3)::BIGINT AS element_id,
       (max(raw) FILTER (fits AND field = 'course_id'))::BIGINT AS course_id,
       (max(raw) FILTER (fits AND field = 'module_id'))::BIGINT AS module_id,
       (max(raw) FILTER (fits AND field = 'lesson_id'))::BIGINT AS lesson_id,
       (max(raw) FILTER (fits AND field = 'topic_id'))::BIGINT AS topic_id,
       (max(raw) FILTER (fits AND field = 'duration_seconds'))::INTEGER AS duration_seconds,
       (max(raw) FILTER (fits AND field = 'score'))::DECIMAL(5, 2) AS score,
       (max(raw) FILTER (fits AND field = 'completed'))::BOOLEAN AS completed,
       (count(raw) FILTER (NOT fits))::INTEGER AS bad_fields
FROM checked
GROUP BY store_key
