-- Wall-clock minutes and their class per interview row.
SELECT record_id, m AS minutes_start_end,
       CASE WHEN m < 25 THEN 'Too short' WHEN m > 120 THEN 'Too long' ELSE 'Okay' END AS check_start_end
FROM (SELECT record_id, (epoch_us("end") - epoch_us(start)) / 60000000.0 AS m FROM interviews)
