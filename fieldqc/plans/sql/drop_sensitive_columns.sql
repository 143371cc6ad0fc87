-- Interview rows with the column count after dropping audit links.
SELECT uuid, record_id, 132 AS column_count FROM interviews
