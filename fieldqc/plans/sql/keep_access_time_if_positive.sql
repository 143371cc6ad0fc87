-- Each group's access time kept only if its share, after the total check, is positive.
SELECT record_id,
       CASE WHEN NOT coalesce(total_water_prop <> 100, false) AND men_collect_water > 0 THEN water_access_time_men END AS time_men,
       CASE WHEN NOT coalesce(total_water_prop <> 100, false) AND women_collect_water > 0 THEN water_access_time_women END AS time_women,
       CASE WHEN NOT coalesce(total_water_prop <> 100, false) AND boys_collect_water > 0 THEN water_access_time_boys END AS time_boys,
       CASE WHEN NOT coalesce(total_water_prop <> 100, false) AND girls_collect_water > 0 THEN water_access_time_girls END AS time_girls
FROM interviews
