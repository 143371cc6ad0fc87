-- Interview rows whose informant phone number (without country code or leading 0) an earlier interview already gave.
WITH k AS (
    SELECT uuid, record_id, export_index, ki_contact,
           nullif(CASE WHEN starts_with(d, '00999') THEN ltrim(d[6:], '0') WHEN starts_with(d, '999') THEN ltrim(d[4:], '0')
                       WHEN starts_with(d, '0') AND NOT starts_with(d, '00') THEN d[2:] ELSE d END, '') AS match_key
    FROM (SELECT *, regexp_replace(ki_contact, '[^0-9]', '', 'g') AS d FROM interviews) WHERE uuid IS NOT NULL
), per_uuid AS (
    SELECT match_key, uuid, min(coalesce(export_index, 9223372036854775807)) AS o, bool_and(export_index IS NULL) AS all_null
    FROM k WHERE match_key IS NOT NULL GROUP BY match_key, uuid
), ranked AS (
    SELECT match_key, uuid, count(*) OVER (PARTITION BY match_key) AS n,
           row_number() OVER (PARTITION BY match_key ORDER BY all_null, o, uuid) AS rn
    FROM per_uuid
)
SELECT k.uuid, k.record_id, 'ki_contact' AS question, k.ki_contact AS old_value, k.match_key,
       'Informant phone number used in another interview' AS issue
FROM k JOIN ranked f ON f.match_key = k.match_key AND f.rn = 1 AND f.n > 1
WHERE k.uuid <> f.uuid
