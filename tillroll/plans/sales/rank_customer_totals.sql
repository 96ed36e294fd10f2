SELECT place, customer_id, name, email, order_rows, total::DOUBLE AS total_amount
FROM ranked_totals JOIN shop_customers USING (customer_id)
