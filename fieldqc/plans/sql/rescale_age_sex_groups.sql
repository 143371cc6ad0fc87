-- Age and sex groups scaled to the reported individuals.
WITH a AS (SELECT *, cccm_populationestimates_individuals AS t, coalesce(number_of_boys_5, 0) + coalesce(number_of_boys_18, 0) + coalesce(number_of_men, 0) + coalesce(number_of_male_elders, 0) + coalesce(number_of_girls_5, 0) + coalesce(number_of_girls_18, 0) + coalesce(number_of_women, 0) + coalesce(number_of_women_elders, 0) AS s FROM interviews),
o AS (SELECT record_id, CASE WHEN t IS NULL OR (s = 0 AND t <> 0) THEN NULL WHEN s = t THEN number_of_boys_5 ELSE CAST(trunc(number_of_boys_5 * t / s) AS INTEGER) END AS number_of_boys_5, CASE WHEN t IS NULL OR (s = 0 AND t <> 0) THEN NULL WHEN s = t THEN number_of_boys_18 ELSE CAST(trunc(number_of_boys_18 * t / s) AS INTEGER) END AS number_of_boys_18, CASE WHEN t IS NULL OR (s = 0 AND t <> 0) THEN NULL WHEN s = t THEN number_of_men ELSE CAST(trunc(number_of_men * t / s) AS INTEGER) END AS number_of_men, CASE WHEN t IS NULL OR (s = 0 AND t <> 0) THEN NULL WHEN s = t THEN number_of_male_elders ELSE CAST(trunc(number_of_male_elders * t / s) AS INTEGER) END AS number_of_male_elders, CASE WHEN t IS NULL OR (s = 0 AND t <> 0) THEN NULL WHEN s = t THEN number_of_girls_5 ELSE CAST(trunc(number_of_girls_5 * t / s) AS INTEGER) END AS number_of_girls_5, CASE WHEN t IS NULL OR (s = 0 AND t <> 0) THEN NULL WHEN s = t THEN number_of_girls_18 ELSE CAST(trunc(number_of_girls_18 * t / s) AS INTEGER) END AS number_of_girls_18, CASE WHEN t IS NULL OR (s = 0 AND t <> 0) THEN NULL WHEN s = t THEN number_of_women ELSE CAST(trunc(number_of_women * t / s) AS INTEGER) END AS number_of_women, CASE WHEN t IS NULL OR (s = 0 AND t <> 0) THEN NULL WHEN s = t THEN number_of_women_elders ELSE CAST(trunc(number_of_women_elders * t / s) AS INTEGER) END AS number_of_women_elders FROM a)
SELECT record_id, number_of_men AS men, number_of_women AS women, number_of_boys_5 AS boys_5, number_of_girls_5 AS girls_5,
       CAST(CASE WHEN number_of_boys_5 IS NOT NULL OR number_of_boys_18 IS NOT NULL OR number_of_men IS NOT NULL OR number_of_male_elders IS NOT NULL OR number_of_girls_5 IS NOT NULL OR number_of_girls_18 IS NOT NULL OR number_of_women IS NOT NULL OR number_of_women_elders IS NOT NULL THEN coalesce(number_of_boys_5, 0) + coalesce(number_of_boys_18, 0) + coalesce(number_of_men, 0) + coalesce(number_of_male_elders, 0) + coalesce(number_of_girls_5, 0) + coalesce(number_of_girls_18, 0) + coalesce(number_of_women, 0) + coalesce(number_of_women_elders, 0) END AS INTEGER) AS total
FROM o
