-- Implausible individuals replaced by families times 5.4.
SELECT record_id, CAST(CASE WHEN f = 0 AND i > 0 THEN 0
                            WHEN i IS NOT NULL AND f > 0 AND (i / f < 3 OR i / f > 8) THEN round_even(f * 5.4, 0)
                            ELSE i END AS INTEGER) AS individuals_calc
FROM (SELECT record_id, cccm_populationestimates_individuals AS i, cccm_populationestimates_families AS f FROM interviews)
