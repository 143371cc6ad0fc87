WITH questions AS (
    SELECT DISTINCT name, trim(substr(type, 12)) AS list_name FROM form_questions WHERE starts_with(type, 'select_one ')
), answers AS (
    UNPIVOT (SELECT record_id, row_number() OVER () AS row_no, CAST(COLUMNS(* EXCLUDE (record_id)) AS VARCHAR) FROM interviews)
    ON * EXCLUDE (record_id, row_no) INTO NAME question VALUE answer
), labels AS (
    SELECT list_name, name, arg_min(label, (region IS NULL, label)) AS label FROM form_choices WHERE label IS NOT NULL GROUP BY ALL
)
SELECT a.record_id, a.question, a.answer, l.label
FROM answers a JOIN questions q ON a.question = q.name
LEFT JOIN labels l ON l.list_name = q.list_name AND l.name = a.answer
