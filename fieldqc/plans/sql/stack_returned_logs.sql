-- Distinct returned-log rows with the change type normalised.
SELECT DISTINCT uuid, question, old_value, issue, check_id, check_binding, lower(trim(change_type)) AS change_type,
       new_value, officer, source_file, returned_on FROM cleaning_log
