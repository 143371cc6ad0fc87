-- First returned entry per uuid, question and old value.
SELECT uuid, question, old_value, returned_on, source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY uuid, question, old_value ORDER BY returned_on, source_file) AS rn
    FROM cleaning_log) WHERE rn = 1
