SELECT customer_id, email,
       coalesce(regexp_full_match(email, '[^@\s\v]+@[^@\s\v]+\.[^@\s\v]+'), false) AS is_valid
FROM shop_customers
