-- The valid uploaded attempts as fact rows.
SELECT * EXCLUDE (batch_id, outcome) FROM {{judged_attempts}} WHERE outcome = 'loaded'
