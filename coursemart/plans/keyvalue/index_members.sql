-- The members of the two set indexes, where key and member are ids.
SELECT DISTINCT family,
       if(family = 'completed', owner, member)::BIGINT AS student_id,
       if(family = 'completed', member, owner)::BIGINT AS element_id
FROM (
    SELECT split_part(store_key, ':', 1) AS family, split_part(store_key, ':', 2) AS owner,
           unnest(members) AS member
    FROM kv_dump
    WHERE kind = 'set'
      AND regexp_full_match(store_key, '(completed|students_by_element):[1-9][0-9]{0,17}')
)
WHERE regexp_full_match(member, '[1-9][0-9]{0,17}')
