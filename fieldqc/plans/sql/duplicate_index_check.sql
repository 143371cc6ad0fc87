-- Every row sharing an export index after the first by record id.
SELECT uuid, 'export_index' AS question, CAST(export_index AS VARCHAR) AS old_value, 'Duplicate value' AS issue
FROM (SELECT uuid, export_index, row_number() OVER (PARTITION BY export_index ORDER BY record_id) AS rn
      FROM interviews WHERE export_index IS NOT NULL)
WHERE rn > 1
