-- The ten largest totals with the name and e-mail of every account that has their id.
SELECT customer_id, name, email, total::DOUBLE AS total_amount
FROM ranked_totals JOIN shop_customers USING (customer_id)
WHERE place <= 10
