-- Integer cells holding 999 or 9999.
SELECT uuid, record_id, 'duration_site_established_in_months' AS question, CAST("duration_site_established_in_months" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "duration_site_established_in_months" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'cccm_populationestimates_shelters' AS question, CAST("cccm_populationestimates_shelters" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "cccm_populationestimates_shelters" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'cccm_populationestimates_families' AS question, CAST("cccm_populationestimates_families" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "cccm_populationestimates_families" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'cccm_populationestimates_individuals' AS question, CAST("cccm_populationestimates_individuals" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "cccm_populationestimates_individuals" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'cccm_idps_arrived' AS question, CAST("cccm_idps_arrived" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "cccm_idps_arrived" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'cccm_idps_departed' AS question, CAST("cccm_idps_departed" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "cccm_idps_departed" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'number_of_boys_5' AS question, CAST("number_of_boys_5" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "number_of_boys_5" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'number_of_boys_18' AS question, CAST("number_of_boys_18" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "number_of_boys_18" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'number_of_men' AS question, CAST("number_of_men" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "number_of_men" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'number_of_male_elders' AS question, CAST("number_of_male_elders" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "number_of_male_elders" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'number_of_girls_5' AS question, CAST("number_of_girls_5" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "number_of_girls_5" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'number_of_girls_18' AS question, CAST("number_of_girls_18" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "number_of_girls_18" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'number_of_women' AS question, CAST("number_of_women" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "number_of_women" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'number_of_women_elders' AS question, CAST("number_of_women_elders" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "number_of_women_elders" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'sleeping_open' AS question, CAST("sleeping_open" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "sleeping_open" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'make_shift' AS question, CAST("make_shift" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "make_shift" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'tent' AS question, CAST("tent" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "tent" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'solid_apartment' AS question, CAST("solid_apartment" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "solid_apartment" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'unfinished' AS question, CAST("unfinished" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "unfinished" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'buul' AS question, CAST("buul" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "buul" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'other_sleeping' AS question, CAST("other_sleeping" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "other_sleeping" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'shelter_sum' AS question, CAST("shelter_sum" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "shelter_sum" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'water_sources_present' AS question, CAST("water_sources_present" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "water_sources_present" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'water_treatment_methods__boiling' AS question, CAST("water_treatment_methods__boiling" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "water_treatment_methods__boiling" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'water_treatment_methods__cloth_filter' AS question, CAST("water_treatment_methods__cloth_filter" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "water_treatment_methods__cloth_filter" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'water_treatment_methods__other_filter' AS question, CAST("water_treatment_methods__other_filter" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "water_treatment_methods__other_filter" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'water_treatment_methods__aquatabs' AS question, CAST("water_treatment_methods__aquatabs" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "water_treatment_methods__aquatabs" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'water_treatment_methods__dnk' AS question, CAST("water_treatment_methods__dnk" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "water_treatment_methods__dnk" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'water_treatment_methods__other' AS question, CAST("water_treatment_methods__other" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "water_treatment_methods__other" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'water_treatment_methods__do_not_treat' AS question, CAST("water_treatment_methods__do_not_treat" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "water_treatment_methods__do_not_treat" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'men_collect_water' AS question, CAST("men_collect_water" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "men_collect_water" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'women_collect_water' AS question, CAST("women_collect_water" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "women_collect_water" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'boys_collect_water' AS question, CAST("boys_collect_water" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "boys_collect_water" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'girls_collect_water' AS question, CAST("girls_collect_water" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "girls_collect_water" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'total_water_prop' AS question, CAST("total_water_prop" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "total_water_prop" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'male_health_problems__no_health_issues' AS question, CAST("male_health_problems__no_health_issues" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "male_health_problems__no_health_issues" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'male_health_problems__awd_cholera' AS question, CAST("male_health_problems__awd_cholera" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "male_health_problems__awd_cholera" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'male_health_problems__resp_problems' AS question, CAST("male_health_problems__resp_problems" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "male_health_problems__resp_problems" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'female_health_problems__no_health_issues' AS question, CAST("female_health_problems__no_health_issues" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "female_health_problems__no_health_issues" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'female_health_problems__awd_cholera' AS question, CAST("female_health_problems__awd_cholera" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "female_health_problems__awd_cholera" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'female_health_problems__resp_problems' AS question, CAST("female_health_problems__resp_problems" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "female_health_problems__resp_problems" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'bathing_male' AS question, CAST("bathing_male" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "bathing_male" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'bathing_female' AS question, CAST("bathing_female" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "bathing_female" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'bathing_non_gendered' AS question, CAST("bathing_non_gendered" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "bathing_non_gendered" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'sanitation_toilets_male' AS question, CAST("sanitation_toilets_male" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "sanitation_toilets_male" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'sanitation_toilets_female' AS question, CAST("sanitation_toilets_female" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "sanitation_toilets_female" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'sanitation_toilets_nongendered' AS question, CAST("sanitation_toilets_nongendered" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "sanitation_toilets_nongendered" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'sanitation_toilets_total' AS question, CAST("sanitation_toilets_total" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "sanitation_toilets_total" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'newly_displaced_prop' AS question, CAST("newly_displaced_prop" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "newly_displaced_prop" IN (999, 9999)
UNION ALL
SELECT uuid, record_id, 'education_facilities__no_available' AS question, CAST("education_facilities__no_available" AS VARCHAR) AS old_value, 'Possible value to be changed to NA' AS issue FROM interviews WHERE "education_facilities__no_available" IN (999, 9999)
