-- One row per record id with copies, site code and district.
SELECT uuid, record_id, export_index, start, "end", submission_time, CAST(submission_time AS DATE) AS submission_date,
       upper(nullif(trim(idp_code), '')) AS site_code,
       list_aggr(list_transform(string_split(regexp_replace(trim(district_name), '\s+', ' ', 'g'), ' '), lambda w: list_aggr(list_transform(string_split(w, '-'), lambda p: upper(p[1]) || lower(p[2:])), 'string_agg', '-')), 'string_agg', ' ') AS district, CAST(copies AS INTEGER) AS copies
FROM (SELECT *, count(*) OVER (PARTITION BY record_id) AS copies,
             row_number() OVER (PARTITION BY record_id) AS rn FROM interviews) WHERE rn = 1
