-- Water shares discarded where the stored total is not 100.
SELECT record_id,
       CASE WHEN coalesce(total_water_prop <> 100, false) THEN NULL ELSE men_collect_water END AS men, CASE WHEN coalesce(total_water_prop <> 100, false) THEN NULL ELSE women_collect_water END AS women,
       CASE WHEN coalesce(total_water_prop <> 100, false) THEN NULL ELSE boys_collect_water END AS boys, CASE WHEN coalesce(total_water_prop <> 100, false) THEN NULL ELSE girls_collect_water END AS girls,
       CASE WHEN coalesce(total_water_prop <> 100, false) THEN 'no' ELSE water_collection_check END AS collection_check
FROM interviews
