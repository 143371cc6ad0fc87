-- Strict and lenient shelter share totals beside the stored total.
SELECT record_id, CAST(sleeping_open + make_shift + tent + solid_apartment + unfinished + buul + other_sleeping AS INTEGER) AS strict,
       CAST(coalesce(sleeping_open, 0) + coalesce(make_shift, 0) + coalesce(tent, 0) + coalesce(solid_apartment, 0) + coalesce(unfinished, 0) + coalesce(buul, 0) + coalesce(other_sleeping, 0) AS INTEGER) AS lenient, shelter_sum AS stored FROM interviews
