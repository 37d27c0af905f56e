-- The outcome and the new id of every student record.
WITH checked AS (
    SELECT DISTINCT feed_id, email,
           CASE WHEN first_name IS NULL OR last_name IS NULL OR email IS NULL
                     OR registration_date IS NULL THEN 'missing_value'
                WHEN length(first_name) > 100 OR length(last_name) > 100 OR length(email) > 255
                    THEN 'too_long'
                WHEN email IN (SELECT email FROM dim_students) THEN 'duplicate' END AS fault
    FROM dimension_feed
    WHERE record_type = 'student'
), judged AS (
    SELECT feed_id, email,
           coalesce(fault, if(feed_id = min(feed_id) OVER (PARTITION BY email, fault),
                              'loaded', 'duplicate')) AS outcome
    FROM checked
)
SELECT *, CASE WHEN outcome = 'loaded'
               THEN row_number() OVER (PARTITION BY outcome ORDER BY feed_id)
                    + (SELECT coalesce(max(student_id), 0) FROM dim_students) END AS student_id
FROM judged
