-- The members of the index of every element that has a topic.
SELECT DISTINCT store_key, element_id, unnest(members) AS member
FROM {{elements_with_topic}}
JOIN kv_dump ON store_key = 'students_by_element:' || element_id AND kind = 'set'
