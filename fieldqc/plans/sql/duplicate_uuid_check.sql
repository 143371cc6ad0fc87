-- Every row of a uuid after its first in export order.
SELECT uuid, record_id, 'uuid' AS question, uuid AS old_value, 'Duplicate uuid' AS issue
FROM (SELECT uuid, record_id, row_number() OVER (PARTITION BY uuid ORDER BY export_index, record_id) AS rn
      FROM interviews)
WHERE rn > 1
