-- Multi-select text rebuilt from its choice columns.
SELECT record_id, 'water_treatment_methods' AS question, nullif(concat_ws(' ', CASE WHEN "water_treatment_methods__boiling" = 1 THEN 'boiling' END, CASE WHEN "water_treatment_methods__cloth_filter" = 1 THEN 'cloth_filter' END, CASE WHEN "water_treatment_methods__other_filter" = 1 THEN 'other_filter' END, CASE WHEN "water_treatment_methods__aquatabs" = 1 THEN 'aquatabs' END, CASE WHEN "water_treatment_methods__dnk" = 1 THEN 'dnk' END, CASE WHEN "water_treatment_methods__other" = 1 THEN 'other' END, CASE WHEN "water_treatment_methods__do_not_treat" = 1 THEN 'do_not_treat' END), '') AS rebuilt, coalesce(nullif(concat_ws(' ', CASE WHEN "water_treatment_methods__boiling" = 1 THEN 'boiling' END, CASE WHEN "water_treatment_methods__cloth_filter" = 1 THEN 'cloth_filter' END, CASE WHEN "water_treatment_methods__other_filter" = 1 THEN 'other_filter' END, CASE WHEN "water_treatment_methods__aquatabs" = 1 THEN 'aquatabs' END, CASE WHEN "water_treatment_methods__dnk" = 1 THEN 'dnk' END, CASE WHEN "water_treatment_methods__other" = 1 THEN 'other' END, CASE WHEN "water_treatment_methods__do_not_treat" = 1 THEN 'do_not_treat' END), ''), '') <> coalesce("water_treatment_methods", '') AS changed FROM interviews
UNION ALL
SELECT record_id, 'education_facilities' AS question, nullif(concat_ws(' ', CASE WHEN "education_facilities__no_available" = 1 THEN 'no_available' END), '') AS rebuilt, coalesce(nullif(concat_ws(' ', CASE WHEN "education_facilities__no_available" = 1 THEN 'no_available' END), ''), '') <> coalesce("education_facilities", '') AS changed FROM interviews
