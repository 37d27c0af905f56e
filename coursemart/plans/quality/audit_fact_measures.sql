-- The rules about times, duration and score that each attempt breaks.
SELECT * FROM (
    SELECT progress_id,
           unnest([
               if(end_time < start_time, 'ends_before_start', NULL),
               if((end_time IS NULL) <> (duration_seconds IS NULL)
                  OR abs(epoch_us(end_time) - epoch_us(start_time)
                         - duration_seconds::BIGINT * 1000000) > 500000,
                  'duration_mismatch', NULL),
               if(start_time < registration_date, 'before_enrollment', NULL),
               if(score < 0 OR score > 100, 'score_out_of_range', NULL),
               if(score IS NOT NULL AND type_name IS DISTINCT FROM 'test',
                  'score_on_non_test', NULL)
           ]) AS rule_name,
           student_id, element_id
    FROM fact_student_progress
    LEFT JOIN dim_course_registrations USING (student_id, course_id)
    LEFT JOIN dim_learning_elements USING (element_id)
    LEFT JOIN dim_element_types ON type_id = element_type_id
)
WHERE rule_name IS NOT NULL
