-- Seven shelter shares rescaled by plain rounding where the stored total is off.
WITH a AS (SELECT *, CASE WHEN sleeping_open IS NOT NULL OR make_shift IS NOT NULL OR tent IS NOT NULL OR solid_apartment IS NOT NULL OR unfinished IS NOT NULL OR buul IS NOT NULL OR other_sleeping IS NOT NULL THEN (coalesce(sleeping_open, 0) + coalesce(make_shift, 0) + coalesce(tent, 0) + coalesce(solid_apartment, 0) + coalesce(unfinished, 0) + coalesce(buul, 0) + coalesce(other_sleeping, 0)) END AS s,
                  coalesce(shelter_sum <> 0 AND shelter_sum <> 100, false) AS off FROM interviews),
o AS (SELECT record_id, CASE WHEN off AND s > 0 THEN CAST(round_even(sleeping_open * 100.0 / s, 0) AS INTEGER) ELSE sleeping_open END AS sleeping_open, CASE WHEN off AND s > 0 THEN CAST(round_even(make_shift * 100.0 / s, 0) AS INTEGER) ELSE make_shift END AS make_shift, CASE WHEN off AND s > 0 THEN CAST(round_even(tent * 100.0 / s, 0) AS INTEGER) ELSE tent END AS tent, CASE WHEN off AND s > 0 THEN CAST(round_even(solid_apartment * 100.0 / s, 0) AS INTEGER) ELSE solid_apartment END AS solid_apartment, CASE WHEN off AND s > 0 THEN CAST(round_even(unfinished * 100.0 / s, 0) AS INTEGER) ELSE unfinished END AS unfinished, CASE WHEN off AND s > 0 THEN CAST(round_even(buul * 100.0 / s, 0) AS INTEGER) ELSE buul END AS buul, CASE WHEN off AND s > 0 THEN CAST(round_even(other_sleeping * 100.0 / s, 0) AS INTEGER) ELSE other_sleeping END AS other_sleeping FROM a)
SELECT record_id, sleeping_open, make_shift, tent, solid_apartment, unfinished, buul, other_sleeping,
       CAST(CASE WHEN sleeping_open IS NOT NULL OR make_shift IS NOT NULL OR tent IS NOT NULL OR solid_apartment IS NOT NULL OR unfinished IS NOT NULL OR buul IS NOT NULL OR other_sleeping IS NOT NULL THEN coalesce(sleeping_open, 0) + coalesce(make_shift, 0) + coalesce(tent, 0) + coalesce(solid_apartment, 0) + coalesce(unfinished, 0) + coalesce(buul, 0) + coalesce(other_sleeping, 0) END AS INTEGER) AS total
FROM o
