-- Every key of the dump once.
SELECT DISTINCT store_key, kind FROM kv_dump
