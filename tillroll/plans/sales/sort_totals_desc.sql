SELECT customer_id, total::DOUBLE AS total_amount FROM ranked_totals ORDER BY place
