-- Interviews in the covered regions.
SELECT uuid, record_id, localisation_region FROM interviews WHERE localisation_region IN ('Bari Coast', 'Juba Delta')
