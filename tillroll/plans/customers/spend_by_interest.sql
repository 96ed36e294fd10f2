SELECT interest, count(*) AS customers, count(t.order_rows) AS buyers,
       coalesce(sum(t.order_rows), 0)::BIGINT AS order_rows,
       coalesce(sum(total), 0)::DOUBLE AS total_amount
FROM (
    SELECT DISTINCT customer_id, lower(trim(unnest(interests), ' ')) AS interest FROM shop_customers
)
LEFT JOIN ranked_totals t USING (customer_id)
WHERE customer_id IS NOT NULL AND interest <> ''
GROUP BY interest
