-- Population answers beyond 1.5 interquartile ranges.
WITH one AS (SELECT DISTINCT ON (record_id) * FROM interviews), long AS (
    SELECT record_id, 'cccm_populationestimates_shelters' AS question, "cccm_populationestimates_shelters" AS value FROM one WHERE "cccm_populationestimates_shelters" IS NOT NULL
    UNION ALL SELECT record_id, 'cccm_populationestimates_families' AS question, "cccm_populationestimates_families" AS value FROM one WHERE "cccm_populationestimates_families" IS NOT NULL
    UNION ALL SELECT record_id, 'cccm_populationestimates_individuals' AS question, "cccm_populationestimates_individuals" AS value FROM one WHERE "cccm_populationestimates_individuals" IS NOT NULL
    UNION ALL SELECT record_id, 'cccm_idps_arrived' AS question, "cccm_idps_arrived" AS value FROM one WHERE "cccm_idps_arrived" IS NOT NULL
    UNION ALL SELECT record_id, 'cccm_idps_departed' AS question, "cccm_idps_departed" AS value FROM one WHERE "cccm_idps_departed" IS NOT NULL
), lx AS (SELECT record_id, question, value, value AS x FROM long ),
st AS (SELECT question, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM lx GROUP BY question)
SELECT record_id, question, value, issue FROM (
    SELECT record_id, question, value,
           CASE WHEN x > q3 + 1.5 * (q3 - q1) THEN 'High outlier' WHEN x < q1 - 1.5 * (q3 - q1) THEN 'Low outlier' END AS issue
    FROM lx JOIN st USING (question)) WHERE issue IS NOT NULL
