-- Every key with the prefix of the topic family, once.
FROM {{kv_scan}} WHERE starts_with(store_key, 'element_topic:')
