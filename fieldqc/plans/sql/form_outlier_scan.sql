-- Integer questions scanned per officer on normal and log scales.
WITH areas AS (
    SELECT DISTINCT list_aggr(list_transform(string_split(regexp_replace(trim(district), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), 'string_agg', ' ') AS d, replace(officer, '/', '_') AS officer FROM officer_areas
), sites AS (
    SELECT upper(nullif(trim(idp_code), '')) AS site_code, list_aggr(list_transform(string_split(regexp_replace(trim(district), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), 'string_agg', ' ') AS d FROM site_frame WHERE idp_code IS NOT NULL
), pairs AS (
    SELECT DISTINCT s.site_code, a.officer FROM sites s JOIN areas a ON a.d = s.d
), so AS (
    SELECT site_code,
           CASE WHEN count(*) = 1 AND trim(min(officer)) <> '' THEN min(officer) ELSE 'No_FO' END AS officer
    FROM pairs GROUP BY site_code
), io AS (SELECT i.*, coalesce(so.officer, 'No_FO') AS officer FROM interviews i LEFT JOIN so ON so.site_code = upper(nullif(trim(i.idp_code), ''))), one AS (SELECT DISTINCT ON (record_id) * FROM io), long AS (
    SELECT record_id, officer AS grp, 'cccm_populationestimates_shelters' AS question, "cccm_populationestimates_shelters" AS value FROM one WHERE "cccm_populationestimates_shelters" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'cccm_populationestimates_families' AS question, "cccm_populationestimates_families" AS value FROM one WHERE "cccm_populationestimates_families" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'cccm_populationestimates_individuals' AS question, "cccm_populationestimates_individuals" AS value FROM one WHERE "cccm_populationestimates_individuals" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'cccm_idps_arrived' AS question, "cccm_idps_arrived" AS value FROM one WHERE "cccm_idps_arrived" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'cccm_idps_departed' AS question, "cccm_idps_departed" AS value FROM one WHERE "cccm_idps_departed" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'number_of_boys_5' AS question, "number_of_boys_5" AS value FROM one WHERE "number_of_boys_5" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'number_of_boys_18' AS question, "number_of_boys_18" AS value FROM one WHERE "number_of_boys_18" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'number_of_men' AS question, "number_of_men" AS value FROM one WHERE "number_of_men" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'number_of_male_elders' AS question, "number_of_male_elders" AS value FROM one WHERE "number_of_male_elders" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'number_of_girls_5' AS question, "number_of_girls_5" AS value FROM one WHERE "number_of_girls_5" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'number_of_girls_18' AS question, "number_of_girls_18" AS value FROM one WHERE "number_of_girls_18" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'number_of_women' AS question, "number_of_women" AS value FROM one WHERE "number_of_women" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'number_of_women_elders' AS question, "number_of_women_elders" AS value FROM one WHERE "number_of_women_elders" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'sleeping_open' AS question, "sleeping_open" AS value FROM one WHERE "sleeping_open" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'make_shift' AS question, "make_shift" AS value FROM one WHERE "make_shift" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'tent' AS question, "tent" AS value FROM one WHERE "tent" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'solid_apartment' AS question, "solid_apartment" AS value FROM one WHERE "solid_apartment" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'unfinished' AS question, "unfinished" AS value FROM one WHERE "unfinished" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'buul' AS question, "buul" AS value FROM one WHERE "buul" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'other_sleeping' AS question, "other_sleeping" AS value FROM one WHERE "other_sleeping" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'water_sources_present' AS question, "water_sources_present" AS value FROM one WHERE "water_sources_present" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'men_collect_water' AS question, "men_collect_water" AS value FROM one WHERE "men_collect_water" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'women_collect_water' AS question, "women_collect_water" AS value FROM one WHERE "women_collect_water" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'boys_collect_water' AS question, "boys_collect_water" AS value FROM one WHERE "boys_collect_water" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'girls_collect_water' AS question, "girls_collect_water" AS value FROM one WHERE "girls_collect_water" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'bathing_male' AS question, "bathing_male" AS value FROM one WHERE "bathing_male" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'bathing_female' AS question, "bathing_female" AS value FROM one WHERE "bathing_female" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'bathing_non_gendered' AS question, "bathing_non_gendered" AS value FROM one WHERE "bathing_non_gendered" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'sanitation_toilets_male' AS question, "sanitation_toilets_male" AS value FROM one WHERE "sanitation_toilets_male" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'sanitation_toilets_female' AS question, "sanitation_toilets_female" AS value FROM one WHERE "sanitation_toilets_female" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'sanitation_toilets_nongendered' AS question, "sanitation_toilets_nongendered" AS value FROM one WHERE "sanitation_toilets_nongendered" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'sanitation_toilets_total' AS question, "sanitation_toilets_total" AS value FROM one WHERE "sanitation_toilets_total" IS NOT NULL
    UNION ALL SELECT record_id, officer AS grp, 'newly_displaced_prop' AS question, "newly_displaced_prop" AS value FROM one WHERE "newly_displaced_prop" IS NOT NULL
), st AS (
    SELECT grp, question, avg(value) AS m, stddev_samp(value) AS s,
           avg(CASE WHEN value > 0 THEN ln(value) END) AS lm, stddev_samp(CASE WHEN value > 0 THEN ln(value) END) AS ls,
           count(DISTINCT value) AS nd
    FROM long GROUP BY grp, question
), flagged AS (
    SELECT record_id, grp, question, value,
           CASE WHEN value > m + 3 * s OR value < m - 3 * s THEN 'outlier (normal distribution)'
                WHEN value > 0 AND (ln(value) > lm + 3 * ls OR ln(value) < lm - 3 * ls) THEN 'outlier (log distribution)'
           END AS issue
    FROM long JOIN st USING (grp, question) WHERE nd >= 3
)
SELECT record_id, grp AS officer, question, value, issue FROM flagged WHERE issue IS NOT NULL
