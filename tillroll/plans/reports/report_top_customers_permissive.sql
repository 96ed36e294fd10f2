SELECT customer_id, name, email, total::DOUBLE AS total_amount
FROM (
    SELECT customer_id, sum(unit_price * quantity) AS total
    FROM order_records
    GROUP BY customer_id
    ORDER BY total DESC NULLS LAST, customer_id NULLS LAST
    LIMIT 10
)
JOIN customer_records USING (customer_id)
