-- Non-blank free-text 'other' answers.
SELECT uuid, record_id, 'ki_role_other' AS question, "ki_role_other" AS old_value, 'Recode other' AS issue FROM interviews WHERE trim("ki_role_other") <> ''
UNION ALL
SELECT uuid, record_id, 'water_treatment_methods_other' AS question, "water_treatment_methods_other" AS old_value, 'Recode other' AS issue FROM interviews WHERE trim("water_treatment_methods_other") <> ''
