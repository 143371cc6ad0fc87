-- Interview and log rows whose uuid is not deleted.
SELECT 'interviews' AS source, uuid FROM interviews i
WHERE NOT EXISTS (SELECT 1 FROM deletion_log d WHERE d.uuid = i.uuid)
UNION ALL
SELECT 'cleaning_log', uuid FROM cleaning_log c
WHERE NOT EXISTS (SELECT 1 FROM deletion_log d WHERE d.uuid = c.uuid)
