SELECT row_number() OVER (ORDER BY paid DESC, customer_id)::INTEGER AS place, customer_id,
       (SELECT min(name) FROM shop_customers c WHERE c.customer_id = payers.customer_id) AS name,
       paid::DOUBLE AS paid_amount, total::DOUBLE AS ordered_amount
FROM (
    SELECT customer_id, sum(paid_amount) AS paid
    FROM distinct_payments
    JOIN (SELECT DISTINCT order_id, customer_id FROM shop_orders) USING (order_id)
    WHERE approved AND paid_amount IS NOT NULL
    GROUP BY customer_id
) payers
JOIN ranked_totals USING (customer_id)
ORDER BY 1
LIMIT 10
