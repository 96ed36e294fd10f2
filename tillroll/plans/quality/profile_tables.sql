WITH cells AS (
    SELECT 'shop_orders' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_payments', *
    FROM (
        SELECT COLUMNS(* EXCLUDE (fraud_check))::VARCHAR,
               fraud_check.is_fraud::VARCHAR AS "fraud_check.is_fraud",
               fraud_check.score::VARCHAR AS "fraud_check.score"
        FROM shop_payments
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_customers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       CASE WHEN column_name NOT IN ('interests', 'portfolio') THEN count(DISTINCT cell) END
           AS distinct_count
FROM cells
GROUP BY table_name, column_name
