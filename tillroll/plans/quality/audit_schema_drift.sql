WITH cells AS (
    SELECT file_name, line_no,
           unnest(['unit_price', 'quantity', 'created_at', 'customer_id']) AS column_name,
           unnest([fields[3], fields[4], fields[5], fields[7]]) AS written,
           unnest([unit_price IS NULL, quantity IS NULL, created_at IS NULL, customer_id IS NULL])
               AS lost
    FROM order_files LEFT JOIN order_records USING (file_name)
)
SELECT file_name, column_name, count(written) AS value_count,
       count(written) FILTER (lost) AS unfit_count,
       min(line_no) FILTER (lost AND written IS NOT NULL) AS first_unfit_line,
       arg_min(written, line_no) FILTER (lost AND written IS NOT NULL) AS first_unfit_value
FROM cells
GROUP BY file_name, column_name
