SELECT file_name,
       CASE WHEN NOT headed THEN 'wrong_header'
            WHEN count(fault) > 0 THEN 'malformed'
            ELSE 'loaded' END AS outcome,
       if(outcome = 'loaded', count(line_no), 0) AS loaded_rows,
       if(outcome = 'loaded', coalesce(sum(unit_price * quantity), 0), 0)::DOUBLE AS loaded_amount
FROM order_files LEFT JOIN order_records USING (file_name)
GROUP BY file_name, headed
