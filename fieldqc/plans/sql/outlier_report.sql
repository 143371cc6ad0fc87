-- Outliers over valid interviews with context, 999 and listed questions left out.
WITH ev AS (
    SELECT DISTINCT uuid, seq, node, start, "end" FROM audit_events
), f AS (
    SELECT uuid, seq, start, "end", lag(start) OVER w AS prev, row_number() OVER w AS rn
    FROM ev
    WHERE node IS NOT NULL AND node <> '' AND NOT contains(node, 'geopoint')
    WINDOW w AS (PARTITION BY uuid ORDER BY seq)
), k AS (
    SELECT * FROM f WHERE rn > 1 AND start IS NOT NULL AND prev IS NOT NULL AND start <> prev
), agg AS (
    SELECT uuid, sum("end" - start) AS ms, bool_or("end" IS NULL) AS open_event FROM k GROUP BY uuid
), trail AS (
    SELECT u.uuid,
           CASE WHEN a.open_event THEN NULL
                ELSE CAST(round_even(coalesce(a.ms, 0) / 60000.0, 0) AS BIGINT) END AS minutes
    FROM (SELECT DISTINCT uuid FROM audit_events) u LEFT JOIN agg a USING (uuid)
), dur AS (
    SELECT i.*,
           CASE WHEN t.uuid IS NOT NULL THEN t.minutes
                ELSE CAST(round_even((epoch_us(i."end") - epoch_us(i.start)) / 60000000.0, 0) AS BIGINT)
           END AS duration,
           CASE WHEN t.uuid IS NOT NULL THEN 'audit' ELSE 'wall' END AS duration_source
    FROM interviews i LEFT JOIN trail t ON t.uuid = i.uuid
), ov AS (
    SELECT uuid, arg_max(validity, epoch_us(decided_at) * 2 + CAST(validity = 'invalid' AS BIGINT)) AS override
    FROM validity_overrides WHERE validity IS NOT NULL GROUP BY uuid
), chk AS (
    SELECT d.*, CASE WHEN d.duration < 25 THEN 'Too short' WHEN d.duration > 120 THEN 'Too long' ELSE 'Okay' END
               AS duration_check, ov.override
    FROM dur d LEFT JOIN ov ON ov.uuid = d.uuid
), v AS (
    SELECT *, CASE WHEN duration_check = 'Okay' THEN 'Okay' ELSE 'invalid' END AS computed,
           coalesce(override, CASE WHEN duration_check = 'Okay' THEN 'Okay' ELSE 'invalid' END) AS validity
    FROM chk
), vv AS (SELECT * FROM v WHERE validity = 'Okay'), one AS (SELECT DISTINCT ON (record_id) * FROM vv), long AS (
    SELECT record_id, 'all' AS grp, 'cccm_populationestimates_shelters' AS question, "cccm_populationestimates_shelters" AS value FROM one WHERE "cccm_populationestimates_shelters" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'cccm_populationestimates_families' AS question, "cccm_populationestimates_families" AS value FROM one WHERE "cccm_populationestimates_families" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'cccm_populationestimates_individuals' AS question, "cccm_populationestimates_individuals" AS value FROM one WHERE "cccm_populationestimates_individuals" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'cccm_idps_arrived' AS question, "cccm_idps_arrived" AS value FROM one WHERE "cccm_idps_arrived" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'cccm_idps_departed' AS question, "cccm_idps_departed" AS value FROM one WHERE "cccm_idps_departed" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'number_of_boys_5' AS question, "number_of_boys_5" AS value FROM one WHERE "number_of_boys_5" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'number_of_boys_18' AS question, "number_of_boys_18" AS value FROM one WHERE "number_of_boys_18" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'number_of_men' AS question, "number_of_men" AS value FROM one WHERE "number_of_men" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'number_of_male_elders' AS question, "number_of_male_elders" AS value FROM one WHERE "number_of_male_elders" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'number_of_girls_5' AS question, "number_of_girls_5" AS value FROM one WHERE "number_of_girls_5" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'number_of_girls_18' AS question, "number_of_girls_18" AS value FROM one WHERE "number_of_girls_18" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'number_of_women' AS question, "number_of_women" AS value FROM one WHERE "number_of_women" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'number_of_women_elders' AS question, "number_of_women_elders" AS value FROM one WHERE "number_of_women_elders" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'sleeping_open' AS question, "sleeping_open" AS value FROM one WHERE "sleeping_open" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'make_shift' AS question, "make_shift" AS value FROM one WHERE "make_shift" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'tent' AS question, "tent" AS value FROM one WHERE "tent" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'solid_apartment' AS question, "solid_apartment" AS value FROM one WHERE "solid_apartment" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'unfinished' AS question, "unfinished" AS value FROM one WHERE "unfinished" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'buul' AS question, "buul" AS value FROM one WHERE "buul" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'other_sleeping' AS question, "other_sleeping" AS value FROM one WHERE "other_sleeping" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'water_sources_present' AS question, "water_sources_present" AS value FROM one WHERE "water_sources_present" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'men_collect_water' AS question, "men_collect_water" AS value FROM one WHERE "men_collect_water" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'women_collect_water' AS question, "women_collect_water" AS value FROM one WHERE "women_collect_water" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'boys_collect_water' AS question, "boys_collect_water" AS value FROM one WHERE "boys_collect_water" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'girls_collect_water' AS question, "girls_collect_water" AS value FROM one WHERE "girls_collect_water" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'bathing_male' AS question, "bathing_male" AS value FROM one WHERE "bathing_male" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'bathing_female' AS question, "bathing_female" AS value FROM one WHERE "bathing_female" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'bathing_non_gendered' AS question, "bathing_non_gendered" AS value FROM one WHERE "bathing_non_gendered" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'sanitation_toilets_male' AS question, "sanitation_toilets_male" AS value FROM one WHERE "sanitation_toilets_male" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'sanitation_toilets_female' AS question, "sanitation_toilets_female" AS value FROM one WHERE "sanitation_toilets_female" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'sanitation_toilets_nongendered' AS question, "sanitation_toilets_nongendered" AS value FROM one WHERE "sanitation_toilets_nongendered" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'sanitation_toilets_total' AS question, "sanitation_toilets_total" AS value FROM one WHERE "sanitation_toilets_total" IS NOT NULL
    UNION ALL SELECT record_id, 'all' AS grp, 'newly_displaced_prop' AS question, "newly_displaced_prop" AS value FROM one WHERE "newly_displaced_prop" IS NOT NULL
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
SELECT f.record_id, o.uuid, f.question, f.value, f.issue, o.idp_code, o.enum_name, o.today
FROM flagged f JOIN one o ON o.record_id = f.record_id
WHERE f.issue IS NOT NULL AND f.value <> 999
  AND f.question NOT IN ('water_sources_present', 'duration_site_established_in_months')
