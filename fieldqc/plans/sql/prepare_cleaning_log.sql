-- Removals and changes to apply to undeleted interviews.
SELECT 'remove' AS part, uuid, replace(question, '/', '__') AS question, old_value, new_value
FROM cleaning_log WHERE lower(trim(change_type)) = 'remove_survey'
UNION ALL
SELECT 'change', uuid, replace(question, '/', '__'), old_value, new_value
FROM cleaning_log WHERE lower(trim(change_type)) = 'change_response'
  AND uuid NOT IN (SELECT uuid FROM deletion_log WHERE uuid IS NOT NULL)
