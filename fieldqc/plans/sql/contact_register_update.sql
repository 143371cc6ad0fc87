-- Consenting informants, one row per name and contact, earliest date kept.
WITH areas AS (
    SELECT DISTINCT list_aggr(list_transform(string_split(regexp_replace(trim(district), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), 'string_agg', ' ') AS d, replace(officer, '/', '_') AS officer FROM officer_areas
), sites AS (
    SELECT upper(nullif(trim(idp_code), '')) AS site_code, list_aggr(list_transform(string_split(regexp_replace(trim(district), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), 'string_agg', ' ') AS d FROM site_frame WHERE idp_code IS NOT NULL
), pairs AS (
    SELECT DISTINCT s.site_code, a.officer FROM sites s JOIN areas a ON a.d = s.d
), so AS (
    SELECT site_code,
           CASE WHEN count(*) = 1 AND trim(min(officer)) <> '' THEN min(officer) ELSE 'No_FO' END AS officer
    FROM pairs GROUP BY site_code
),
r AS (
    SELECT i.*, coalesce(so.officer, 'No_FO') AS officer,
           row_number() OVER (PARTITION BY i.ki_name, i.ki_contact ORDER BY i.today NULLS LAST, i.export_index, i.record_id) AS rn
    FROM interviews i LEFT JOIN so ON so.site_code = upper(nullif(trim(i.idp_code), ''))
    WHERE i.future_rc_consent = 'yes'
)
SELECT ki_name, ki_contact, today AS first_date, idp_code, ki_role, officer, 'round_8' AS study FROM r WHERE rn = 1
