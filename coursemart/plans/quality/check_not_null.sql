-- The missing required values of the feeds.
SELECT * EXCLUDE (value) FROM {{required_values}} WHERE value IS NULL
