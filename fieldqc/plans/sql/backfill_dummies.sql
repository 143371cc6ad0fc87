-- Choice columns filled with 0 where the parent was answered.
SELECT record_id, 'water_treatment_methods__boiling' AS question, CAST(CASE WHEN water_treatment_methods IS NOT NULL THEN coalesce("water_treatment_methods__boiling", 0) ELSE "water_treatment_methods__boiling" END AS INTEGER) AS value FROM interviews
UNION ALL
SELECT record_id, 'water_treatment_methods__cloth_filter' AS question, CAST(CASE WHEN water_treatment_methods IS NOT NULL THEN coalesce("water_treatment_methods__cloth_filter", 0) ELSE "water_treatment_methods__cloth_filter" END AS INTEGER) AS value FROM interviews
UNION ALL
SELECT record_id, 'water_treatment_methods__other_filter' AS question, CAST(CASE WHEN water_treatment_methods IS NOT NULL THEN coalesce("water_treatment_methods__other_filter", 0) ELSE "water_treatment_methods__other_filter" END AS INTEGER) AS value FROM interviews
UNION ALL
SELECT record_id, 'water_treatment_methods__aquatabs' AS question, CAST(CASE WHEN water_treatment_methods IS NOT NULL THEN coalesce("water_treatment_methods__aquatabs", 0) ELSE "water_treatment_methods__aquatabs" END AS INTEGER) AS value FROM interviews
UNION ALL
SELECT record_id, 'water_treatment_methods__dnk' AS question, CAST(CASE WHEN water_treatment_methods IS NOT NULL THEN coalesce("water_treatment_methods__dnk", 0) ELSE "water_treatment_methods__dnk" END AS INTEGER) AS value FROM interviews
UNION ALL
SELECT record_id, 'water_treatment_methods__other' AS question, CAST(CASE WHEN water_treatment_methods IS NOT NULL THEN coalesce("water_treatment_methods__other", 0) ELSE "water_treatment_methods__other" END AS INTEGER) AS value FROM interviews
UNION ALL
SELECT record_id, 'water_treatment_methods__do_not_treat' AS question, CAST(CASE WHEN water_treatment_methods IS NOT NULL THEN coalesce("water_treatment_methods__do_not_treat", 0) ELSE "water_treatment_methods__do_not_treat" END AS INTEGER) AS value FROM interviews
UNION ALL
SELECT record_id, 'education_facilities__no_available' AS question, CAST(CASE WHEN education_facilities IS NOT NULL THEN coalesce("education_facilities__no_available", 0) ELSE "education_facilities__no_available" END AS INTEGER) AS value FROM interviews
