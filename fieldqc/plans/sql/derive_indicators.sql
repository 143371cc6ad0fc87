-- Derived indicators of the release.
SELECT record_id, CAST(round_even(cccm_populationestimates_individuals * 20 / 100.0, 0) AS INTEGER) AS individuals_20pct,
       cccm_idps_arrived - cccm_idps_departed AS net_arrivals, CAST(CASE WHEN time_site_established = 'years' THEN n * 12 WHEN time_site_established = 'months' THEN n END AS INTEGER) AS months,
       CAST(submission_time AS DATE) AS submission_date
FROM (SELECT *, CASE WHEN TRY_CAST(trim(duration_site_established) AS DECIMAL(38, 10)) > -2147483649
                  AND TRY_CAST(trim(duration_site_established) AS DECIMAL(38, 10)) < 2147483648
             THEN CAST(trunc(TRY_CAST(trim(duration_site_established) AS DECIMAL(38, 10))) AS INTEGER) END AS n FROM interviews)
