-- Cells that nulling the 999 code changes: numeric non-key cells equal to 999.
WITH one AS (SELECT DISTINCT ON (record_id) * FROM interviews), cd AS (
    SELECT record_id, uuid, 'geopoint_latitude' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "geopoint_latitude" = 999
    UNION ALL SELECT record_id, uuid, 'geopoint_longitude' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "geopoint_longitude" = 999
    UNION ALL SELECT record_id, uuid, 'geopoint_altitude' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "geopoint_altitude" = 999
    UNION ALL SELECT record_id, uuid, 'geopoint_precision' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "geopoint_precision" = 999
    UNION ALL SELECT record_id, uuid, 'pt_sample_lat' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "pt_sample_lat" = 999
    UNION ALL SELECT record_id, uuid, 'pt_sample_lon' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "pt_sample_lon" = 999
    UNION ALL SELECT record_id, uuid, 'distance_to_site' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "distance_to_site" = 999
    UNION ALL SELECT record_id, uuid, 'duration_site_established_in_months' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "duration_site_established_in_months" = 999
    UNION ALL SELECT record_id, uuid, 'cccm_populationestimates_shelters' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "cccm_populationestimates_shelters" = 999
    UNION ALL SELECT record_id, uuid, 'cccm_populationestimates_families' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "cccm_populationestimates_families" = 999
    UNION ALL SELECT record_id, uuid, 'cccm_populationestimates_individuals' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "cccm_populationestimates_individuals" = 999
    UNION ALL SELECT record_id, uuid, 'cccm_idps_arrived' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "cccm_idps_arrived" = 999
    UNION ALL SELECT record_id, uuid, 'cccm_idps_departed' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "cccm_idps_departed" = 999
    UNION ALL SELECT record_id, uuid, 'number_of_boys_5' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "number_of_boys_5" = 999
    UNION ALL SELECT record_id, uuid, 'number_of_boys_18' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "number_of_boys_18" = 999
    UNION ALL SELECT record_id, uuid, 'number_of_men' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "number_of_men" = 999
    UNION ALL SELECT record_id, uuid, 'number_of_male_elders' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "number_of_male_elders" = 999
    UNION ALL SELECT record_id, uuid, 'number_of_girls_5' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "number_of_girls_5" = 999
    UNION ALL SELECT record_id, uuid, 'number_of_girls_18' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "number_of_girls_18" = 999
    UNION ALL SELECT record_id, uuid, 'number_of_women' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "number_of_women" = 999
    UNION ALL SELECT record_id, uuid, 'number_of_women_elders' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "number_of_women_elders" = 999
    UNION ALL SELECT record_id, uuid, 'sleeping_open' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "sleeping_open" = 999
    UNION ALL SELECT record_id, uuid, 'make_shift' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "make_shift" = 999
    UNION ALL SELECT record_id, uuid, 'tent' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "tent" = 999
    UNION ALL SELECT record_id, uuid, 'solid_apartment' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "solid_apartment" = 999
    UNION ALL SELECT record_id, uuid, 'unfinished' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "unfinished" = 999
    UNION ALL SELECT record_id, uuid, 'buul' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "buul" = 999
    UNION ALL SELECT record_id, uuid, 'other_sleeping' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "other_sleeping" = 999
    UNION ALL SELECT record_id, uuid, 'shelter_sum' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "shelter_sum" = 999
    UNION ALL SELECT record_id, uuid, 'water_sources_present' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "water_sources_present" = 999
    UNION ALL SELECT record_id, uuid, 'water_treatment_methods__boiling' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "water_treatment_methods__boiling" = 999
    UNION ALL SELECT record_id, uuid, 'water_treatment_methods__cloth_filter' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "water_treatment_methods__cloth_filter" = 999
    UNION ALL SELECT record_id, uuid, 'water_treatment_methods__other_filter' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "water_treatment_methods__other_filter" = 999
    UNION ALL SELECT record_id, uuid, 'water_treatment_methods__aquatabs' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "water_treatment_methods__aquatabs" = 999
    UNION ALL SELECT record_id, uuid, 'water_treatment_methods__dnk' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "water_treatment_methods__dnk" = 999
    UNION ALL SELECT record_id, uuid, 'water_treatment_methods__do_not_treat' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "water_treatment_methods__do_not_treat" = 999
    UNION ALL SELECT record_id, uuid, 'men_collect_water' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "men_collect_water" = 999
    UNION ALL SELECT record_id, uuid, 'women_collect_water' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "women_collect_water" = 999
    UNION ALL SELECT record_id, uuid, 'boys_collect_water' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "boys_collect_water" = 999
    UNION ALL SELECT record_id, uuid, 'girls_collect_water' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "girls_collect_water" = 999
    UNION ALL SELECT record_id, uuid, 'total_water_prop' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "total_water_prop" = 999
    UNION ALL SELECT record_id, uuid, 'male_health_problems__no_health_issues' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "male_health_problems__no_health_issues" = 999
    UNION ALL SELECT record_id, uuid, 'male_health_problems__awd_cholera' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "male_health_problems__awd_cholera" = 999
    UNION ALL SELECT record_id, uuid, 'male_health_problems__resp_problems' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "male_health_problems__resp_problems" = 999
    UNION ALL SELECT record_id, uuid, 'female_health_problems__no_health_issues' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "female_health_problems__no_health_issues" = 999
    UNION ALL SELECT record_id, uuid, 'female_health_problems__awd_cholera' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "female_health_problems__awd_cholera" = 999
    UNION ALL SELECT record_id, uuid, 'female_health_problems__resp_problems' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "female_health_problems__resp_problems" = 999
    UNION ALL SELECT record_id, uuid, 'bathing_male' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "bathing_male" = 999
    UNION ALL SELECT record_id, uuid, 'bathing_female' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "bathing_female" = 999
    UNION ALL SELECT record_id, uuid, 'bathing_non_gendered' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "bathing_non_gendered" = 999
    UNION ALL SELECT record_id, uuid, 'sanitation_toilets_male' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "sanitation_toilets_male" = 999
    UNION ALL SELECT record_id, uuid, 'sanitation_toilets_female' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "sanitation_toilets_female" = 999
    UNION ALL SELECT record_id, uuid, 'sanitation_toilets_nongendered' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "sanitation_toilets_nongendered" = 999
    UNION ALL SELECT record_id, uuid, 'sanitation_toilets_total' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "sanitation_toilets_total" = 999
    UNION ALL SELECT record_id, uuid, 'newly_displaced_prop' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "newly_displaced_prop" = 999
    UNION ALL SELECT record_id, uuid, 'education_facilities__no_available' AS question, '999' AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM one WHERE "education_facilities__no_available" = 999
)
SELECT record_id, uuid, question, old_value, new_value FROM cd
