-- Health scale answers aligned with ticked problems.
SELECT record_id, CASE WHEN coalesce(CASE WHEN male_health_problems__no_health_issues = 1 THEN 'none' ELSE male_sickness END = 'none', false) AND coalesce(CASE WHEN male_health_problems__no_health_issues = 1 THEN 'none' ELSE male_wounds END = 'none', false) AND coalesce(CASE WHEN male_health_problems__no_health_issues = 1 THEN 'none' ELSE male_mental_health END = 'none', false) AND (coalesce(male_health_problems__awd_cholera = 1, false) OR coalesce(male_health_problems__resp_problems = 1, false)) THEN 'dnk' ELSE CASE WHEN male_health_problems__no_health_issues = 1 THEN 'none' ELSE male_sickness END END AS male_sickness, CASE WHEN male_health_problems__no_health_issues = 1 THEN 'none' ELSE male_wounds END AS male_wounds, CASE WHEN male_health_problems__no_health_issues = 1 THEN 'none' ELSE male_mental_health END AS male_mental_health,
       CASE WHEN coalesce(CASE WHEN female_health_problems__no_health_issues = 1 THEN 'none' ELSE female_sickness END = 'none', false) AND coalesce(CASE WHEN female_health_problems__no_health_issues = 1 THEN 'none' ELSE female_wounds END = 'none', false) AND coalesce(CASE WHEN female_health_problems__no_health_issues = 1 THEN 'none' ELSE female_mental_health END = 'none', false) AND (coalesce(female_health_problems__awd_cholera = 1, false) OR coalesce(female_health_problems__resp_problems = 1, false)) THEN 'dnk' ELSE CASE WHEN female_health_problems__no_health_issues = 1 THEN 'none' ELSE female_sickness END END AS female_sickness, CASE WHEN female_health_problems__no_health_issues = 1 THEN 'none' ELSE female_wounds END AS female_wounds, CASE WHEN female_health_problems__no_health_issues = 1 THEN 'none' ELSE female_mental_health END AS female_mental_health
FROM interviews
