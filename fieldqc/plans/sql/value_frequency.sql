-- Interview rows per non-null informant role.
SELECT ki_role AS value, count(*) AS n FROM interviews WHERE ki_role IS NOT NULL GROUP BY ki_role
