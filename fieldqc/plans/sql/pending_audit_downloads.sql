-- Audit links of interviews with no landed trail.
SELECT DISTINCT uuid, audit_url FROM interviews
WHERE trim(audit_url) <> '' AND uuid NOT IN (SELECT DISTINCT uuid FROM audit_events)
