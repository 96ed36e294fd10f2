WITH stored_rows AS (
    SELECT * REPLACE (list_sort(map_entries(portfolio)) AS portfolio) FROM shop_customers
), export_rows AS (
    SELECT customer_id, name, birth_date, tax_id, email, interests,
           list_sort(map_entries(portfolio)) AS portfolio
    FROM customer_records
)
SELECT side, customer_id, name, birth_date, tax_id, email, count(*) AS surplus
FROM (
    SELECT 'stored' AS side, * FROM (FROM stored_rows EXCEPT ALL FROM export_rows)
    UNION ALL
    SELECT 'export', * FROM (FROM export_rows EXCEPT ALL FROM stored_rows)
)
GROUP BY side, customer_id, name, birth_date, tax_id, email, interests, portfolio
