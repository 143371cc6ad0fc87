-- Filled values per possibly personal column.
SELECT 'enum_name' AS "column", count(*) FILTER (WHERE trim("enum_name") <> '') AS filled FROM interviews
UNION ALL
SELECT 'district_name' AS "column", count(*) FILTER (WHERE trim("district_name") <> '') AS filled FROM interviews
UNION ALL
SELECT 'ki_name' AS "column", count(*) FILTER (WHERE trim("ki_name") <> '') AS filled FROM interviews
UNION ALL
SELECT 'ki_contact' AS "column", count(*) FILTER (WHERE trim("ki_contact") <> '') AS filled FROM interviews
UNION ALL
SELECT 'referral_name' AS "column", count(*) FILTER (WHERE trim("referral_name") <> '') AS filled FROM interviews
UNION ALL
SELECT 'referral_phone' AS "column", count(*) FILTER (WHERE trim("referral_phone") <> '') AS filled FROM interviews
UNION ALL
SELECT 'geopoint' AS "column", count(*) FILTER (WHERE trim("geopoint") <> '') AS filled FROM interviews
UNION ALL
SELECT 'geopoint_latitude', count("geopoint_latitude") FROM interviews
UNION ALL
SELECT 'geopoint_longitude', count("geopoint_longitude") FROM interviews
UNION ALL
SELECT 'geopoint_altitude', count("geopoint_altitude") FROM interviews
UNION ALL
SELECT 'geopoint_precision', count("geopoint_precision") FROM interviews
