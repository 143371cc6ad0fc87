-- Water sources cleared where none is present.
SELECT record_id, CASE WHEN water_sources_present = 0 THEN NULL ELSE water_sources_primary END AS "primary",
       CASE WHEN water_sources_present = 0 THEN CASE WHEN water_sources_domestic IS NOT NULL THEN 'water_trucking_distrib' END
            ELSE water_sources_domestic END AS domestic
FROM interviews
