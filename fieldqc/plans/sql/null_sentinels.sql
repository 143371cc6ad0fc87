-- Cells equal to 999 per row and individuals after nulling them.
SELECT record_id, CAST(CASE WHEN "geopoint_latitude" = 999 THEN 1 ELSE 0 END + CASE WHEN "geopoint_longitude" = 999 THEN 1 ELSE 0 END + CASE WHEN "geopoint_altitude" = 999 THEN 1 ELSE 0 END + CASE WHEN "geopoint_precision" = 999 THEN 1 ELSE 0 END + CASE WHEN "pt_sample_lat" = 999 THEN 1 ELSE 0 END + CASE WHEN "pt_sample_lon" = 999 THEN 1 ELSE 0 END + CASE WHEN "distance_to_site" = 999 THEN 1 ELSE 0 END + CASE WHEN "duration_site_established_in_months" = 999 THEN 1 ELSE 0 END + CASE WHEN "cccm_populationestimates_shelters" = 999 THEN 1 ELSE 0 END + CASE WHEN "cccm_populationestimates_families" = 999 THEN 1 ELSE 0 END + CASE WHEN "cccm_populationestimates_individuals" = 999 THEN 1 ELSE 0 END + CASE WHEN "cccm_idps_arrived" = 999 THEN 1 ELSE 0 END + CASE WHEN "cccm_idps_departed" = 999 THEN 1 ELSE 0 END + CASE WHEN "number_of_boys_5" = 999 THEN 1 ELSE 0 END + CASE WHEN "number_of_boys_18" = 999 THEN 1 ELSE 0 END + CASE WHEN "number_of_men" = 999 THEN 1 ELSE 0 END + CASE WHEN "number_of_male_elders" = 999 THEN 1 ELSE 0 END + CASE WHEN "number_of_girls_5" = 999 THEN 1 ELSE 0 END + CASE WHEN "number_of_girls_18" = 999 THEN 1 ELSE 0 END + CASE WHEN "number_of_women" = 999 THEN 1 ELSE 0 END + CASE WHEN "number_of_women_elders" = 999 THEN 1 ELSE 0 END + CASE WHEN "sleeping_open" = 999 THEN 1 ELSE 0 END + CASE WHEN "make_shift" = 999 THEN 1 ELSE 0 END + CASE WHEN "tent" = 999 THEN 1 ELSE 0 END + CASE WHEN "solid_apartment" = 999 THEN 1 ELSE 0 END + CASE WHEN "unfinished" = 999 THEN 1 ELSE 0 END + CASE WHEN "buul" = 999 THEN 1 ELSE 0 END + CASE WHEN "other_sleeping" = 999 THEN 1 ELSE 0 END + CASE WHEN "shelter_sum" = 999 THEN 1 ELSE 0 END + CASE WHEN "water_sources_present" = 999 THEN 1 ELSE 0 END + CASE WHEN "water_treatment_methods__boiling" = 999 THEN 1 ELSE 0 END + CASE WHEN "water_treatment_methods__cloth_filter" = 999 THEN 1 ELSE 0 END + CASE WHEN "water_treatment_methods__other_filter" = 999 THEN 1 ELSE 0 END + CASE WHEN "water_treatment_methods__aquatabs" = 999 THEN 1 ELSE 0 END + CASE WHEN "water_treatment_methods__dnk" = 999 THEN 1 ELSE 0 END + CASE WHEN "water_treatment_methods__other" = 999 THEN 1 ELSE 0 END + CASE WHEN "water_treatment_methods__do_not_treat" = 999 THEN 1 ELSE 0 END + CASE WHEN "men_collect_water" = 999 THEN 1 ELSE 0 END + CASE WHEN "women_collect_water" = 999 THEN 1 ELSE 0 END + CASE WHEN "boys_collect_water" = 999 THEN 1 ELSE 0 END + CASE WHEN "girls_collect_water" = 999 THEN 1 ELSE 0 END + CASE WHEN "total_water_prop" = 999 THEN 1 ELSE 0 END + CASE WHEN "male_health_problems__no_health_issues" = 999 THEN 1 ELSE 0 END + CASE WHEN "male_health_problems__awd_cholera" = 999 THEN 1 ELSE 0 END + CASE WHEN "male_health_problems__resp_problems" = 999 THEN 1 ELSE 0 END + CASE WHEN "female_health_problems__no_health_issues" = 999 THEN 1 ELSE 0 END + CASE WHEN "female_health_problems__awd_cholera" = 999 THEN 1 ELSE 0 END + CASE WHEN "female_health_problems__resp_problems" = 999 THEN 1 ELSE 0 END + CASE WHEN "bathing_male" = 999 THEN 1 ELSE 0 END + CASE WHEN "bathing_female" = 999 THEN 1 ELSE 0 END + CASE WHEN "bathing_non_gendered" = 999 THEN 1 ELSE 0 END + CASE WHEN "sanitation_toilets_male" = 999 THEN 1 ELSE 0 END + CASE WHEN "sanitation_toilets_female" = 999 THEN 1 ELSE 0 END + CASE WHEN "sanitation_toilets_nongendered" = 999 THEN 1 ELSE 0 END + CASE WHEN "sanitation_toilets_total" = 999 THEN 1 ELSE 0 END + CASE WHEN "newly_displaced_prop" = 999 THEN 1 ELSE 0 END + CASE WHEN "education_facilities__no_available" = 999 THEN 1 ELSE 0 END AS INTEGER) AS nulled,
       CASE WHEN cccm_populationestimates_individuals = 999 THEN NULL ELSE cccm_populationestimates_individuals END AS individuals
FROM interviews
