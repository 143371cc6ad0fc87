-- Per frame site: distinct submissions collected, accepted and rejected, and the remaining target.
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
), ov AS (
    SELECT uuid, arg_max(validity, (decided_at, validity = 'invalid')) AS override
    FROM validity_overrides WHERE validity IS NOT NULL GROUP BY uuid
), iv AS (
    SELECT i.record_id, upper(nullif(trim(i.idp_code), '')) AS site,
           CASE WHEN t.uuid IS NOT NULL THEN t.minutes
                ELSE CAST(round_even((epoch_us(i."end") - epoch_us(i.start)) / 60000000.0, 0) AS BIGINT)
           END AS duration,
           ov.override
    FROM interviews i LEFT JOIN trail t USING (uuid) LEFT JOIN ov USING (uuid)
), v AS (
    SELECT record_id, site,
           coalesce(override, CASE WHEN duration < 25 OR duration > 120 THEN 'invalid' ELSE 'Okay' END) AS validity
    FROM iv WHERE site IS NOT NULL
), per_site AS (
    SELECT site,
           count(DISTINCT record_id) AS collected_data,
           count(DISTINCT record_id) FILTER (WHERE validity = 'Okay') AS accepted,
           count(DISTINCT record_id) FILTER (WHERE validity = 'invalid') AS deleted
    FROM v GROUP BY site
)
SELECT f.idp_code, f.sample_size,
       CAST(coalesce(p.collected_data, 0) AS BIGINT) AS collected_data,
       CAST(coalesce(p.accepted, 0) AS BIGINT) AS accepted,
       CAST(coalesce(p.deleted, 0) AS BIGINT) AS deleted,
       CAST(f.sample_size - coalesce(p.accepted, 0) AS BIGINT) AS remaining
FROM site_frame f
LEFT JOIN per_site p ON p.site = upper(nullif(trim(f.idp_code), ''))
