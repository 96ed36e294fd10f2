WITH delays AS (
    SELECT upper(trim(payment_method, ' ')) AS payment_method,
           date_trunc('month', ordered_at)::DATE AS order_month, count(*) AS payments,
           list_sort(list((epoch_us(processed_at) - epoch_us(ordered_at)) / 1e6)) AS sorted
    FROM distinct_payments
    JOIN (SELECT order_id, min(created_at) AS ordered_at FROM shop_orders GROUP BY order_id)
        USING (order_id)
    WHERE approved AND processed_at IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT payment_method, order_month, payments,
       sorted[(50 * payments + 99) // 100] AS p50_seconds,
       sorted[(90 * payments + 99) // 100] AS p90_seconds,
       sorted[(99 * payments + 99) // 100] AS p99_seconds
FROM delays
