-- First row of each uuid by export index.
SELECT uuid, record_id, export_index, submission_time, cccm_populationestimates_individuals FROM (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY export_index, record_id) AS rn FROM interviews) WHERE rn = 1
