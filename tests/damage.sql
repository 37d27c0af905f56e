-- Odd rows for the tests. All of this damage, and every name and address in it, is made up.

-- Missing parents at every level of the catalog and of the fact table.
DELETE FROM dim_element_types WHERE type_name = 'podcast';
DELETE FROM dim_topics WHERE topic_id IN (60, 61, 62);
DELETE FROM dim_courses WHERE course_id = 4;
DELETE FROM dim_modules WHERE module_id % 17 = 3;
DELETE FROM dim_lessons WHERE lesson_id % 23 = 5;
DELETE FROM dim_learning_elements WHERE element_id % 29 = 7;
DELETE FROM dim_students WHERE student_id % 19 = 8;

-- Values that break a declared length or range, and values that only just keep to it.
UPDATE dim_topics SET topic_name = repeat('я', 256) WHERE topic_id = 40;
UPDATE dim_element_types SET description = repeat('x', 256) WHERE type_name = 'essay';
UPDATE dim_courses SET course_name = repeat('🙂', 256) WHERE course_id = 9;
UPDATE dim_courses SET course_name = repeat('🙂', 255), is_active = NULL WHERE course_id = 10;
UPDATE dim_students SET first_name = repeat('é', 101) WHERE student_id = 12;
UPDATE dim_learning_elements SET difficulty_level = element_id % 8 - 1 WHERE element_id % 31 = 0;

-- A dangling parent id that is the next free id, and a topic that is its own parent.
UPDATE dim_topics SET parent_topic_id = (SELECT max(topic_id) + 1 FROM dim_topics)
WHERE topic_id = 70;
UPDATE dim_topics SET parent_topic_id = topic_id WHERE topic_id = 71;

-- Text that a careless export would change.
UPDATE dim_topics SET topic_name = topic_name || e'\t"quoted"\r\n\\'
WHERE topic_id BETWEEN 6 AND 19;
UPDATE dim_learning_elements
SET title = ['', ' ', 'None', '\N', '\\N', '"', '""', e'\r', e'a\r\nb', 'ends in \', '\t',
             '#', '\&', chr(0), chr(65279) || 'x', chr(8232), 'element_id'][element_id],
    content_url = [NULL, '', e'\t', ' " '][element_id % 4 + 1]
WHERE element_id <= 17;

-- Null flags and measures.
UPDATE fact_student_progress SET is_completed = NULL WHERE progress_id % 13 = 0;
UPDATE fact_student_progress SET duration_seconds = NULL WHERE progress_id % 7 = 0;
UPDATE fact_student_progress SET end_time = NULL, score = NULL WHERE progress_id % 37 = 0;
UPDATE fact_student_progress SET duration_seconds = 2147483647 WHERE progress_id % 211 = 0;
UPDATE dim_learning_elements SET is_required = NULL WHERE element_id % 11 = 0;

-- Attempts outside the calendar, at its edges, and in the hour that New York skipped in 2022.
UPDATE fact_student_progress
SET start_time = ['1969-12-31 23:59:59.5', '2019-12-27', '2019-12-25 23:59:59', '2020-01-01',
                  '2022-03-13 01:59:59', '2022-03-13 02:30:00', '2022-12-31 23:59:59.999999',
                  '2023-12-31 23:59:59', '2024-01-01'][progress_id % 9 + 1]::TIMESTAMP
WHERE progress_id % 101 = 0;
UPDATE dim_students SET registration_date = '2022-03-13 02:30:00' WHERE student_id = 5;

-- Extreme ids, and a student whose attempts all start at one instant.
INSERT INTO fact_student_progress
SELECT * REPLACE (
    progress_id + 5000000000 AS progress_id,
    [-1, 0, -64, -9223372036854775808, 9223372036854775807][progress_id % 5 + 1] AS student_id
)
FROM fact_student_progress WHERE progress_id % 9 = 0;
UPDATE fact_student_progress SET start_time = '2022-05-05 10:00:00' WHERE student_id = 0;
INSERT INTO dim_course_registrations VALUES
    (-9000000000000000000, -1, 1, '2022-03-13 02:30:00.000001', NULL, NULL),
    (9000000000000000000, 0, 1, '2022-11-06 01:30:00', '2022-01-01', true),
    (8000000000000000000, 0, 777, '1999-12-31 23:59:59.999999', NULL, false);

-- Uploads at the limits of the score and duration types.
INSERT INTO attempt_feed
SELECT 900000 + n, 900000 + n // 3, TIMESTAMP '2022-03-14 02:30:00', 2,
       (SELECT min(element_id) FROM dim_learning_elements
        JOIN dim_lessons USING (lesson_id) JOIN dim_modules USING (module_id)
        JOIN dim_element_types ON type_id = element_type_id WHERE type_name = 'test'),
       TIMESTAMP '2022-03-13 02:30:00' - to_microseconds(n % 2),
       TIMESTAMP '2022-03-13 02:30:00' + to_microseconds(
           [499999, -500000, 2147483647499999, -2147483648500000, 3600000000][n % 5 + 1]),
       ['999.994', '999.995', '-999.994999999999999999', '-0.004', '-0.005', '', '.5', '5.', '+5',
        e'90\n', '٩٠', repeat('0', 50) || '7.125', repeat('9', 50)][n % 13 + 1],
       NULL
FROM range(130) AS numbers (n);

-- Outlines with null and empty lists and null entries, and records of unknown types.
INSERT INTO dimension_feed BY NAME
SELECT 900000 + n AS feed_id, 'course' AS record_type, TIMESTAMP '2023-10-01' AS received_at,
       'Odd outline' AS course_name, TIMESTAMP '2023-10-01' AS creation_date,
       [
           NULL,
           [],
           [NULL],
           [{module_name: 'm', lessons: [NULL]}],
           [{module_name: 'm', lessons: [{lesson_name: 'l', topic_name: 'Hadoop', elements: [
               NULL,
               {title: repeat('t', 256), type_name: repeat('y', 51), difficulty_level: 0,
                is_required: true, content_url: NULL}
           ]}]}],
           [{module_name: 'a', lessons: NULL},
            {module_name: 'b', lessons: []},
            {module_name: 'c', lessons: [
                {lesson_name: 'd', topic_name: 'Hadoop', elements: NULL},
                {lesson_name: '', topic_name: 'hadoop', elements: [
                    {title: '', type_name: 'Video', difficulty_level: NULL, is_required: NULL,
                     content_url: 'u'}
                ]}
            ]}],
           [{module_name: 'm', lessons: [{lesson_name: 'l', topic_name: 'Loop A', elements: []}]}],
           [{module_name: 'm', lessons: [{lesson_name: 'l', topic_name: repeat('я', 256),
                                          elements: [
               {title: 't', type_name: 'test', difficulty_level: 5, is_required: false,
                content_url: NULL}
           ]}]}]
       ][n] AS modules
FROM range(1, 9) AS numbers (n);
INSERT INTO dimension_feed (feed_id, record_type, received_at, topic_name, parent_name) VALUES
    (910001, 'topic', '2023-10-01', 'Loop A', 'Loop B'),
    (910002, 'topic', '2023-10-01', 'Loop B', 'Loop A'),
    (910003, 'topic', '2023-10-01', 'Own parent', 'Own parent'),
    (910004, 'topic', '2023-10-01', 'Hadoop', 'Parent of a stored topic'),
    (910005, 'topic', '2023-10-01', 'Loop A', 'Parent of a loser'),
    (910006, 'topic', '2023-10-01', 'Second try', repeat('p', 256)),
    (910007, 'topic', '2023-10-01', 'Second try', ''),
    (910008, 'Topic', '2023-10-01', 'Of an unknown record type', NULL);

-- Keys and values that only look right.
INSERT INTO kv_dump (store_key, kind, text_value) VALUES
    (e'student_reg_date:777\n', 'string', '2022-01-01'),
    ('student_reg_date:0778', 'string', '2022-01-01'),
    ('student_reg_date:999999999999999999', 'string', '2022'),
    ('student_reg_date:9999999999999999999', 'string', '2022'),
    ('element_topic:900001', 'string', 'Hadoop'),
    ('element_difficulty:900001', 'string', '  +000000004 '),
    ('element_topic:900002', 'string', 'Hadoop'),
    ('element_difficulty:900002', 'string', e'5\n'),
    ('element_type:900003', 'string', NULL),
    ('element_type:900004:1', 'string', 'video'),
    (':no family', 'list', NULL),
    ('', 'string', '');
INSERT INTO kv_dump (store_key, kind, members) VALUES
    ('students_by_element:900001', 'set', ['10', NULL, '9', '09', '9', '-1', ' 1']),
    ('students_by_element:900002', 'set', ['9']),
    ('completed:900001', 'set', NULL);
INSERT INTO kv_dump (store_key, kind, hash_fields) VALUES
    ('progress:10:900001', 'hash', NULL),
    ('progress:9:900001', 'hash', [
        NULL,
        {field_name: NULL, field_value: '3'},
        {field_name: 'course_id', field_value: NULL},
        {field_name: 'course_id', field_value: '7'},
        {field_name: 'duration_seconds', field_value: '2147483648'},
        {field_name: 'score', field_value: '-999.995'},
        {field_name: 'completed', field_value: 'TRUE'},
        {field_name: 'completed', field_value: 'true'}
    ]);
