-- Six shelter shares as whole percentages summing to 100.
WITH a AS (SELECT *, CASE WHEN sleeping_open IS NOT NULL OR make_shift IS NOT NULL OR tent IS NOT NULL OR solid_apartment IS NOT NULL OR unfinished IS NOT NULL OR buul IS NOT NULL THEN (coalesce(sleeping_open, 0) + coalesce(make_shift, 0) + coalesce(tent, 0) + coalesce(solid_apartment, 0) + coalesce(unfinished, 0) + coalesce(buul, 0)) END AS s FROM interviews),
b AS (SELECT *, coalesce(s > 0 AND s <> 100, false) AS rescale, CASE WHEN s > 0 THEN CAST(round_even(sleeping_open * 100.0 / s, 0) AS INTEGER) END AS r_sleeping_open, CASE WHEN s > 0 THEN CAST(round_even(make_shift * 100.0 / s, 0) AS INTEGER) END AS r_make_shift, CASE WHEN s > 0 THEN CAST(round_even(tent * 100.0 / s, 0) AS INTEGER) END AS r_tent, CASE WHEN s > 0 THEN CAST(round_even(solid_apartment * 100.0 / s, 0) AS INTEGER) END AS r_solid_apartment, CASE WHEN s > 0 THEN CAST(round_even(unfinished * 100.0 / s, 0) AS INTEGER) END AS r_unfinished, CASE WHEN s > 0 THEN CAST(round_even(buul * 100.0 / s, 0) AS INTEGER) END AS r_buul FROM a),
c AS (SELECT *, greatest(r_sleeping_open, r_make_shift, r_tent, r_solid_apartment, r_unfinished, r_buul) AS top,
             100 - (coalesce(r_sleeping_open, 0) + coalesce(r_make_shift, 0) + coalesce(r_tent, 0) + coalesce(r_solid_apartment, 0) + coalesce(r_unfinished, 0) + coalesce(r_buul, 0)) AS residue FROM b),
e AS (SELECT *, CASE WHEN r_sleeping_open = top THEN 'sleeping_open' WHEN r_make_shift = top THEN 'make_shift' WHEN r_tent = top THEN 'tent' WHEN r_solid_apartment = top THEN 'solid_apartment' WHEN r_unfinished = top THEN 'unfinished' WHEN r_buul = top THEN 'buul' END AS first_top FROM c),
o AS (SELECT record_id, CASE WHEN rescale THEN CASE WHEN first_top = 'sleeping_open' THEN r_sleeping_open + residue ELSE r_sleeping_open END ELSE sleeping_open END AS sleeping_open, CASE WHEN rescale THEN CASE WHEN first_top = 'make_shift' THEN r_make_shift + residue ELSE r_make_shift END ELSE make_shift END AS make_shift, CASE WHEN rescale THEN CASE WHEN first_top = 'tent' THEN r_tent + residue ELSE r_tent END ELSE tent END AS tent, CASE WHEN rescale THEN CASE WHEN first_top = 'solid_apartment' THEN r_solid_apartment + residue ELSE r_solid_apartment END ELSE solid_apartment END AS solid_apartment, CASE WHEN rescale THEN CASE WHEN first_top = 'unfinished' THEN r_unfinished + residue ELSE r_unfinished END ELSE unfinished END AS unfinished, CASE WHEN rescale THEN CASE WHEN first_top = 'buul' THEN r_buul + residue ELSE r_buul END ELSE buul END AS buul FROM e)
SELECT record_id, sleeping_open, make_shift, tent, solid_apartment, unfinished, buul,
       CAST(CASE WHEN sleeping_open IS NOT NULL OR make_shift IS NOT NULL OR tent IS NOT NULL OR solid_apartment IS NOT NULL OR unfinished IS NOT NULL OR buul IS NOT NULL THEN coalesce(sleeping_open, 0) + coalesce(make_shift, 0) + coalesce(tent, 0) + coalesce(solid_apartment, 0) + coalesce(unfinished, 0) + coalesce(buul, 0) END AS INTEGER) AS total
FROM o
