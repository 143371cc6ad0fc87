-- GPS fixes less precise than 50 metres.
SELECT record_id, geopoint_precision > 50 AS imprecise FROM interviews
