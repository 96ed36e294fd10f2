WITH stored_rows AS (
    SELECT * REPLACE (list_sort(map_entries(portfolio)) AS portfolio) FROM shop_customers
), winners AS (
    SELECT customer_id, name, birth_date, tax_id, email, interests,
           list_sort(map_entries(portfolio)) AS portfolio
    FROM customer_records
    WHERE NOT malformed AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT customer_id, name, birth_date, tax_id, email,
       list_sum([holding.value FOR holding IN portfolio])::DOUBLE AS portfolio_total, merge_action
FROM (
    SELECT *,
           CASE WHEN customer_id IN (SELECT customer_id FROM (FROM stored_rows EXCEPT FROM winners))
                    THEN 'updated'
                WHEN customer_id IN (SELECT customer_id FROM stored_rows) THEN 'unchanged'
                ELSE 'inserted' END AS merge_action
    FROM winners
    UNION ALL
    SELECT *, 'kept' FROM stored_rows ANTI JOIN winners USING (customer_id)
)
