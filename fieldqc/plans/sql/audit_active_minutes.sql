-- Active minutes per uuid: counted events in seq order, first and repeated starts dropped.
WITH ev AS (
    SELECT DISTINCT uuid, seq, node, start, "end" FROM audit_events
), f AS (
    SELECT uuid, seq, start, "end",
           lag(start) OVER w AS prev,
           row_number() OVER w AS rn
    FROM ev
    WHERE node IS NOT NULL AND node <> '' AND NOT contains(node, 'geopoint')
    WINDOW w AS (PARTITION BY uuid ORDER BY seq)
), k AS (
    SELECT * FROM f WHERE rn > 1 AND start IS NOT NULL AND prev IS NOT NULL AND start <> prev
), agg AS (
    SELECT uuid, count(*) AS n, sum("end" - start) AS ms, bool_or("end" IS NULL) AS open_event
    FROM k GROUP BY uuid
)
SELECT u.uuid,
       CASE WHEN a.open_event THEN NULL
            ELSE CAST(round_even(coalesce(a.ms, 0) / 60000.0, 0) AS BIGINT) END AS active_minutes,
       CAST(coalesce(a.n, 0) AS BIGINT) AS events
FROM (SELECT DISTINCT uuid FROM audit_events) u
LEFT JOIN agg a USING (uuid)
