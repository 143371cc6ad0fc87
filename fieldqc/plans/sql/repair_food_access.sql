-- Food access and distance band made to agree.
WITH d AS (
    SELECT record_id, foodsecurity_access AS access,
           CASE WHEN foodsecurity_access = 'yes' AND foodsecurity_access_distance_min IN ('more_60', '3160') THEN '1530'
                ELSE foodsecurity_access_distance_min END AS distance
    FROM interviews
)
SELECT record_id, CASE WHEN access = 'no' AND distance = 'less_15' THEN 'yes' ELSE access END AS access, distance FROM d
