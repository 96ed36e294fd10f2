WITH RECURSIVE reach(customer_id, reached) AS (
    SELECT DISTINCT customer_id, customer_id FROM shop_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, neighbour FROM reach JOIN account_links ON account = reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
