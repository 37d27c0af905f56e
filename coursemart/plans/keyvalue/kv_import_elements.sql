-- The three string keys of each element as one row.
SELECT split_part(store_key, ':', 2)::BIGINT AS element_id,
       max(text_value) FILTER (starts_with(store_key, 'element_type:')) AS type_name,
       max(text_value) FILTER (starts_with(store_key, 'element_topic:')) AS topic_name,
       max(try_cast(text_value AS INTEGER)) FILTER (
           starts_with(store_key, 'element_difficulty:')
           AND regexp_full_match(text_value, ' *[+-]?[0-9]{1,9} *')
       ) AS difficulty_level
FROM kv_dump
WHERE kind = 'string'
  AND regexp_full_match(store_key, 'element_(type|topic|difficulty):[1-9][0-9]{0,17}')
GROUP BY ALL
