-- The difficulty text of every element that has a topic.
SELECT DISTINCT 'element_difficulty:' || element_id AS store_key, element_id, d.text_value AS value
FROM {{elements_with_topic}}
LEFT JOIN kv_dump d ON d.store_key = 'element_difficulty:' || element_id AND d.kind = 'string'
