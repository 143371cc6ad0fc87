-- One issue row per interview row over 500 m from its sample point without a reason.
SELECT uuid, localisation_region AS region, district_name AS district, strftime(today, '%Y-%m-%d') AS today, enum_name AS enumerator,
       'geopoint' AS question, 'Far from the sample point without a reason' AS issue, geopoint AS old_value,
       CAST(NULL AS VARCHAR) AS new_value, CAST(NULL AS VARCHAR) AS reason, 'check' AS action, ki_contact
FROM interviews WHERE distance_to_site > 500 AND trim(coalesce(reasons_why_far, '')) = ''
