-- Haversine metres to the sample point, flagged above 500.
SELECT record_id, m AS metres, m > 500 AS too_far FROM (SELECT record_id, 2 * 6371000.0 * asin(sqrt(pow(sin((radians(pt_sample_lat) - radians(geopoint_latitude)) / 2), 2)
      + cos(radians(geopoint_latitude)) * cos(radians(pt_sample_lat)) * pow(sin((radians(pt_sample_lon) - radians(geopoint_longitude)) / 2), 2))) AS m FROM interviews)
