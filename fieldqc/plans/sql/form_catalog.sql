WITH held AS (
    SELECT column_name AS name FROM (DESCRIBE interviews)
), asked AS (
    SELECT name, any_value(label) AS label, any_value(type) AS type FROM form_questions WHERE name IN (SELECT name FROM held) GROUP BY name
), classed AS (
    SELECT *, CASE WHEN type IN ('integer', 'geopoint') THEN type WHEN contains(type, 'select_one') THEN 'select_one'
        WHEN contains(type, 'select_multiple') THEN 'select_multiple' ELSE 'other' END AS class FROM asked
)
SELECT name AS question, label, class,
    CASE WHEN class LIKE 'select%' THEN substr(type, strpos(type, ' ') + 1) END AS list_name,
    CASE WHEN class LIKE 'select%' THEN (SELECT count(DISTINCT c.name) FROM form_choices c WHERE c.list_name = substr(type, strpos(type, ' ') + 1)) END AS choices,
    CAST((SELECT count(*) FROM held h WHERE starts_with(h.name, classed.name || '__')) AS INTEGER) AS dummies
FROM classed
