WITH keys AS (
    SELECT 'shop_customers' AS owner, 'customer_id' AS name, customer_id::VARCHAR AS id
    FROM shop_customers
    UNION ALL SELECT 'shop_orders', 'customer_id', customer_id::VARCHAR FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'order_id', order_id FROM shop_orders
    UNION ALL SELECT 'shop_payments', 'order_id', order_id FROM shop_payments
), counts AS (
    SELECT owner, name, id, count(*) AS n,
           id IS NOT NULL AND count(*) OVER (PARTITION BY name, id) = 1 AS unmatched
    FROM keys
    GROUP BY owner, name, id
)
SELECT owner || '.' || name AS key_name, sum(n)::BIGINT AS row_count,
       sum(if(id IS NULL, n, 0))::BIGINT AS null_rows, count(id) AS distinct_keys,
       count(id) FILTER (n > 1) AS repeated_keys, max(if(id IS NULL, 0, n)) AS max_rows_per_key,
       count(*) FILTER (unmatched) AS unmatched_keys,
       sum(if(unmatched, n, 0))::BIGINT AS unmatched_rows
FROM counts
GROUP BY owner, name
