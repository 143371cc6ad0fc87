-- Water treatment answers consistent with a none or unknown share.
WITH p AS (
    SELECT *, CASE WHEN water_treatment_proportion IN ('all', 'few', 'many', 'some') AND water_treatment_methods__do_not_treat = 1
                   THEN 'none' ELSE water_treatment_proportion END AS proportion
    FROM interviews
), r AS (
    SELECT *, coalesce(proportion IN ('none', 'dnk'), false) AS hit,
           coalesce(proportion IN ('none', 'dnk'), false) AND coalesce(water_treatment_methods__do_not_treat = 0, false) AS reset
    FROM p
)
SELECT record_id, proportion,
       CASE WHEN reset THEN proportion ELSE water_treatment_methods END AS methods,
       CASE WHEN reset THEN NULL ELSE water_treatment_methods_other END AS methods_other,
       CASE WHEN reset THEN 0 ELSE water_treatment_methods__boiling END AS boiling,
       CASE WHEN reset THEN 0 ELSE water_treatment_methods__aquatabs END AS aquatabs,
       CASE WHEN hit THEN 1 ELSE water_treatment_methods__do_not_treat END AS do_not_treat
FROM r
