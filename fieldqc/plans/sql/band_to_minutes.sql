-- Travel bands as lower-bound minutes, daily and release modes.
SELECT record_id,
       CAST(CASE nfi_access_distance_min_male WHEN 'less_15' THEN 0 WHEN '1530' THEN 15 WHEN '3160' THEN 31 WHEN 'more_60' THEN 60 ELSE 999 END AS INTEGER) AS nfi_male, CAST(CASE nfi_access_distance_min_fem WHEN 'less_15' THEN 0 WHEN '1530' THEN 15 WHEN '3160' THEN 31 WHEN 'more_60' THEN 60 ELSE 999 END AS INTEGER) AS nfi_fem,
       CAST(CASE foodsecurity_access_distance_min WHEN 'less_15' THEN 0 WHEN '1530' THEN 15 WHEN '3160' THEN 31 WHEN 'more_60' THEN 60 ELSE 999 END AS INTEGER) AS food,
       CAST(CASE nfi_access_distance_min_male WHEN 'less_15' THEN 0 WHEN '1530' THEN 15 WHEN '3160' THEN 31 WHEN 'more_60' THEN 60 ELSE NULL END AS INTEGER) AS nfi_male_release, CAST(CASE nfi_access_distance_min_fem WHEN 'less_15' THEN 0 WHEN '1530' THEN 15 WHEN '3160' THEN 31 WHEN 'more_60' THEN 60 ELSE NULL END AS INTEGER) AS nfi_fem_release,
       CAST(CASE foodsecurity_access_distance_min WHEN 'less_15' THEN 0 WHEN '1530' THEN 15 WHEN '3160' THEN 31 WHEN 'more_60' THEN 60 ELSE NULL END AS INTEGER) AS food_release
FROM interviews
