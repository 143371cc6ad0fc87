-- Band label codes and the referral answer as Yes or No.
SELECT record_id,
       CASE nfi_access_distance_min_male WHEN '1530' THEN '15_30' WHEN '3160' THEN '31_60' ELSE nfi_access_distance_min_male END AS nfi_male,
       CASE nfi_access_distance_min_fem WHEN '1530' THEN '15_30' WHEN '3160' THEN '31_60' ELSE nfi_access_distance_min_fem END AS nfi_fem,
       CASE foodsecurity_access_distance_min WHEN '1530' THEN '15_30' WHEN '3160' THEN '31_60' ELSE foodsecurity_access_distance_min END AS food,
       CASE WHEN starts_with(referral_person, 'y') THEN 'Yes' WHEN starts_with(referral_person, 'n') THEN 'No' END AS referral_yn
FROM interviews
