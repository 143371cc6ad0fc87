-- Rows of each officer's latest returned workbook.
WITH d AS (
    SELECT *, CAST(try_strptime(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') AS DATE) AS file_date
    FROM cleaning_log
), dd AS (SELECT * FROM d WHERE file_date IS NOT NULL),
l AS (SELECT officer, arg_max(source_file, (file_date, source_file)) AS f FROM dd GROUP BY officer)
SELECT dd.uuid, dd.question, dd.old_value, dd.issue, dd.check_id, dd.check_binding, dd.change_type, dd.new_value,
       dd.officer, dd.source_file, dd.returned_on, dd.file_date
FROM dd JOIN l ON l.officer IS NOT DISTINCT FROM dd.officer AND l.f = dd.source_file
