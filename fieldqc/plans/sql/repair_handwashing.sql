-- Handwashing answer agreeing with bathing facilities.
WITH b AS (SELECT record_id, bathing_male + bathing_female + bathing_non_gendered AS bathing, hygiene_handwashingfacilities AS h FROM interviews)
SELECT record_id, CAST(bathing AS INTEGER) AS bathing,
       CASE WHEN bathing = 0 AND h IN ('all', 'many') THEN 'few'
            WHEN h = 'none' AND bathing >= 100 THEN 'many'
            WHEN h = 'none' AND bathing >= 50 THEN 'some'
            WHEN h = 'none' AND bathing >= 10 THEN 'few' ELSE h END AS handwashing
FROM b
