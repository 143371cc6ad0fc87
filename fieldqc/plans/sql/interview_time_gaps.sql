-- Gap in minutes to the enumerator's interview before, and overlap with any earlier one.
WITH one AS (
    SELECT uuid, start, "end", trim(enum_name) AS enumerator,
           row_number() OVER (PARTITION BY uuid ORDER BY export_index, record_id) AS rn FROM interviews
)
SELECT uuid, enumerator, lag(uuid) OVER w AS previous_uuid,
       (epoch_us(start) - epoch_us(lag("end") OVER w)) / 60000000.0 AS gap_minutes,
       coalesce(start < max("end") OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS overlaps
FROM one WHERE rn = 1 AND start IS NOT NULL AND enumerator <> ''
WINDOW w AS (PARTITION BY enumerator ORDER BY start, uuid)
