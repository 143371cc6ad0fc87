-- Log entries that cannot be applied safely.
WITH n AS (
    SELECT uuid, replace(question, '/', '__') AS question, lower(trim(change_type)) AS kind, new_value
    FROM cleaning_log
), cv AS (
    SELECT uuid, question, count(DISTINCT new_value) AS nv FROM n WHERE new_value IS NOT NULL GROUP BY uuid, question
), f AS (
    SELECT uuid, question, 'unknown uuid' AS finding FROM n WHERE uuid IS NULL OR uuid NOT IN (SELECT uuid FROM interviews WHERE uuid IS NOT NULL)
    UNION ALL
    SELECT uuid, question, 'unknown question' FROM n
    WHERE (kind IS NULL OR kind <> 'remove_survey') AND (question IS NULL OR question NOT IN ('uuid', 'record_id', 'export_index', 'start', 'end', 'submission_time', 'today', 'deviceid', 'enum_name', 'audit', 'audit_url', 'any_comments', 'consent', 'intro_consent', 'future_rc_consent', 'localisation_region', 'district_name', 'idp_code', 'idp_site', 'ki_name', 'ki_contact', 'ki_age', 'ki_role', 'ki_role_other', 'ki_gender', 'ki_status', 'ki_resident', 'referral_person', 'referral_name', 'referral_phone', 'geopoint', 'geopoint_latitude', 'geopoint_longitude', 'geopoint_altitude', 'geopoint_precision', 'pt_sample_lat', 'pt_sample_lon', 'distance_to_site', 'reasons_why_far', 'time_site_established', 'duration_site_established', 'duration_site_established_in_months', 'cccm_idps_arrival', 'camp_structure', 'cccm_populationestimates_shelters', 'cccm_populationestimates_families', 'cccm_populationestimates_individuals', 'cccm_idps_arrived', 'cccm_idps_departed', 'number_of_boys_5', 'number_of_boys_18', 'number_of_men', 'number_of_male_elders', 'number_of_girls_5', 'number_of_girls_18', 'number_of_women', 'number_of_women_elders', 'sleeping_open', 'make_shift', 'tent', 'solid_apartment', 'unfinished', 'buul', 'other_sleeping', 'shelter_sum', 'none', 'blanket', 'sleeping_mat', 'plastic_sheet', 'kitchen_utensils', 'solar_lamp', 'jerrican', 'proporting_secure_lock', 'male_sickness', 'male_wounds', 'male_mental_health', 'female_sickness', 'female_wounds', 'female_mental_health', 'nfi_access_distance_min_male', 'nfi_access_distance_min_fem', 'foodsecurity_access_distance_min', 'foodsecurity_access', 'water_sources_present', 'water_sources_primary', 'water_sources_domestic', 'water_treatment_proportion', 'water_treatment_methods', 'water_treatment_methods_other', 'water_treatment_methods__boiling', 'water_treatment_methods__cloth_filter', 'water_treatment_methods__other_filter', 'water_treatment_methods__aquatabs', 'water_treatment_methods__dnk', 'water_treatment_methods__other', 'water_treatment_methods__do_not_treat', 'men_collect_water', 'women_collect_water', 'boys_collect_water', 'girls_collect_water', 'total_water_prop', 'water_collection_check', 'water_access_time_men', 'water_access_time_women', 'water_access_time_boys', 'water_access_time_girls', 'male_health_problems__no_health_issues', 'male_health_problems__awd_cholera', 'male_health_problems__resp_problems', 'female_health_problems__no_health_issues', 'female_health_problems__awd_cholera', 'female_health_problems__resp_problems', 'bathing_male', 'bathing_female', 'bathing_non_gendered', 'sanitation_toilets_male', 'sanitation_toilets_female', 'sanitation_toilets_nongendered', 'sanitation_toilets_total', 'hygiene_handwashingfacilities', 'evictions_landowner', 'evictions_tenureagreement', 'type_land_agreement', 'pay_rent', 'rent_payment', 'receive_new_idp', 'newly_displaced_prop', 'nfi_access', 'nfi_items_available', 'water_access_problem', 'water_access_barriers', 'education_facilities', 'education_facilities__no_available', 'education_access_distance_min'))
    UNION ALL
    SELECT uuid, question, 'unknown change type' FROM n
    WHERE kind IS NULL OR kind NOT IN ('change_response', 'no_action', 'blank_response', 'remove_survey')
    UNION ALL
    SELECT uuid, question, 'missing new value' FROM n WHERE kind = 'change_response' AND new_value IS NULL
    UNION ALL
    SELECT uuid, question, 'bad new value' FROM n
    WHERE kind = 'change_response' AND new_value IS NOT NULL AND question IN ('record_id', 'export_index', 'duration_site_established_in_months', 'cccm_populationestimates_shelters', 'cccm_populationestimates_families', 'cccm_populationestimates_individuals', 'cccm_idps_arrived', 'cccm_idps_departed', 'number_of_boys_5', 'number_of_boys_18', 'number_of_men', 'number_of_male_elders', 'number_of_girls_5', 'number_of_girls_18', 'number_of_women', 'number_of_women_elders', 'sleeping_open', 'make_shift', 'tent', 'solid_apartment', 'unfinished', 'buul', 'other_sleeping', 'shelter_sum', 'water_sources_present', 'water_treatment_methods__boiling', 'water_treatment_methods__cloth_filter', 'water_treatment_methods__other_filter', 'water_treatment_methods__aquatabs', 'water_treatment_methods__dnk', 'water_treatment_methods__other', 'water_treatment_methods__do_not_treat', 'men_collect_water', 'women_collect_water', 'boys_collect_water', 'girls_collect_water', 'total_water_prop', 'male_health_problems__no_health_issues', 'male_health_problems__awd_cholera', 'male_health_problems__resp_problems', 'female_health_problems__no_health_issues', 'female_health_problems__awd_cholera', 'female_health_problems__resp_problems', 'bathing_male', 'bathing_female', 'bathing_non_gendered', 'sanitation_toilets_male', 'sanitation_toilets_female', 'sanitation_toilets_nongendered', 'sanitation_toilets_total', 'newly_displaced_prop', 'education_facilities__no_available')
      AND coalesce(TRY_CAST(trim(new_value) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(new_value) AS DECIMAL(38, 10))), false) = false
    UNION ALL
    SELECT n.uuid, n.question, 'conflicting edits' FROM n JOIN cv ON cv.uuid = n.uuid AND cv.question = n.question WHERE cv.nv > 1
)
SELECT DISTINCT uuid, question, finding FROM f
