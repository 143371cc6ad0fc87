-- Past logs, suppressed, distinct, on uuids with a valid row.
WITH ev AS (
    SELECT DISTINCT uuid, seq, node, start, "end" FROM audit_events
), f AS (
    SELECT uuid, seq, start, "end", lag(start) OVER w AS prev, row_number() OVER w AS rn
    FROM ev
    WHERE node IS NOT NULL AND node <> '' AND NOT contains(node, 'geopoint')
    WINDOW w AS (PARTITION BY uuid ORDER BY seq)
), k AS (
    SELECT * FROM f WHERE rn > 1 AND start IS NOT NULL AND prev IS NOT NULL AND start <> prev
), agg AS (
    SELECT uuid, sum("end" - start) AS ms, bool_or("end" IS NULL) AS open_event FROM k GROUP BY uuid
), trail AS (
    SELECT u.uuid,
           CASE WHEN a.open_event THEN NULL
                ELSE CAST(round_even(coalesce(a.ms, 0) / 60000.0, 0) AS BIGINT) END AS minutes
    FROM (SELECT DISTINCT uuid FROM audit_events) u LEFT JOIN agg a USING (uuid)
), dur AS (
    SELECT i.*,
           CASE WHEN t.uuid IS NOT NULL THEN t.minutes
                ELSE CAST(round_even((epoch_us(i."end") - epoch_us(i.start)) / 60000000.0, 0) AS BIGINT)
           END AS duration,
           CASE WHEN t.uuid IS NOT NULL THEN 'audit' ELSE 'wall' END AS duration_source
    FROM interviews i LEFT JOIN trail t ON t.uuid = i.uuid
), ov AS (
    SELECT uuid, arg_max(validity, epoch_us(decided_at) * 2 + CAST(validity = 'invalid' AS BIGINT)) AS override
    FROM validity_overrides WHERE validity IS NOT NULL GROUP BY uuid
), chk AS (
    SELECT d.*, CASE WHEN d.duration < 25 THEN 'Too short' WHEN d.duration > 120 THEN 'Too long' ELSE 'Okay' END
               AS duration_check, ov.override
    FROM dur d LEFT JOIN ov ON ov.uuid = d.uuid
), v AS (
    SELECT *, CASE WHEN duration_check = 'Okay' THEN 'Okay' ELSE 'invalid' END AS computed,
           coalesce(override, CASE WHEN duration_check = 'Okay' THEN 'Okay' ELSE 'invalid' END) AS validity
    FROM chk
)
SELECT DISTINCT uuid, question, old_value, issue, check_id, check_binding, change_type, new_value, officer, returned_on
FROM cleaning_log
WHERE question IS NOT NULL AND question <> 'consent'
  AND (issue IS NULL OR issue NOT IN ('Possible value to be changed to NA', 'Duration is lower or higher than the thresholds'))
  AND uuid IN (SELECT uuid FROM v WHERE validity = 'Okay')
