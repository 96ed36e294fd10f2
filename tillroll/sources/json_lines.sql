-- Every line of both JSON tables; the document is null unless the line is an object.
SELECT *,
       trim(line, ' ') <> '' AS is_record,
       CASE WHEN regexp_matches(line, '^\s*\{') THEN try_cast(line AS JSON) END AS document
FROM (
    SELECT 'customer_json_lines' AS source_table, * FROM customer_json_lines
    UNION ALL
    SELECT 'payment_json_lines', * FROM payment_json_lines
)
