-- Undeleted uuids whose corrected shelter shares sum to 100.
SELECT uuid, total FROM (
    SELECT uuid, sum(TRY_CAST(trim(new_value) AS DOUBLE)) AS total FROM cleaning_log
    WHERE lower(trim(change_type)) = 'change_response'
      AND question IN ('sleeping_open', 'make_shift', 'tent', 'solid_apartment', 'unfinished', 'buul', 'other_sleeping')
      AND uuid NOT IN (SELECT uuid FROM deletion_log WHERE uuid IS NOT NULL)
    GROUP BY uuid) WHERE total = 100
