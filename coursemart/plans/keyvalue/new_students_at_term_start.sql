-- The store's students whose sign-up date starts with 2022.
SELECT DISTINCT split_part(store_key, ':', 2)::BIGINT AS student_id
FROM kv_dump
WHERE kind = 'string'
  AND regexp_full_match(store_key, 'student_reg_date:[1-9][0-9]{0,17}')
  AND starts_with(text_value, '2022')
