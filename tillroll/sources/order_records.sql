-- The order records read permissively, with the first fault of each.
SELECT file_name, line_no, line, fields,
       fields[1] AS order_id,
       fields[2] AS product,
       CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]{1,16}(\.[0-9]{1,2})?')
            THEN try_cast(fields[3] AS DECIMAL(18, 2)) END AS unit_price,
       CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+')
            THEN try_cast(fields[4] AS BIGINT) END AS quantity,
       CASE WHEN regexp_full_match(fields[5],
                                   '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(fields[5] AS TIMESTAMP) END AS created_at,
       fields[6] AS state,
       CASE WHEN regexp_full_match(fields[7], '[+-]?[0-9]+')
            THEN try_cast(fields[7] AS BIGINT) END AS customer_id,
       CASE WHEN len(fields) <> 7 THEN 'field_count'
            WHEN fields[3] IS NOT NULL AND unit_price IS NULL THEN 'unit_price'
            WHEN fields[4] IS NOT NULL AND quantity IS NULL THEN 'quantity'
            WHEN fields[5] IS NOT NULL AND created_at IS NULL THEN 'created_at'
            WHEN fields[7] IS NOT NULL AND customer_id IS NULL THEN 'customer_id' END AS fault
FROM csv_lines
WHERE source_table = 'order_csv_lines' AND is_record
