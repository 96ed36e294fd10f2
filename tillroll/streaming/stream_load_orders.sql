SELECT file_name, count(*) - count(fault) AS accepted_rows, count(fault) AS quarantined_rows,
       coalesce(sum(unit_price * quantity) FILTER (fault IS NULL), 0)::DOUBLE AS accepted_amount
FROM order_records
GROUP BY file_name
