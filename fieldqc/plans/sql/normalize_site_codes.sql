-- Canonical site code and frame membership per interview row.
SELECT record_id, idp_code, upper(nullif(trim(idp_code), '')) AS site_code,
       coalesce(upper(nullif(trim(idp_code), '')) IN (SELECT upper(nullif(trim(idp_code), '')) FROM site_frame WHERE upper(nullif(trim(idp_code), '')) IS NOT NULL), false) AS in_frame
FROM interviews
