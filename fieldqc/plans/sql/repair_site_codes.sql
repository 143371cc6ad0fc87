-- The first rule whose condition holds rewrites the first match in the site code.
SELECT record_id, idp_code,
       CASE WHEN today = DATE '2026-04-01' AND localisation_region = 'Bari Coast' THEN regexp_replace(idp_code, '^CCCM-', 'CCCM-2023-')
            WHEN idp_code = 'CCCM-SO0901-0000007' THEN regexp_replace(idp_code, 'SO0901', 'SO0901(U)')
            ELSE idp_code END AS repaired
FROM interviews
