WITH contents AS (
    SELECT DISTINCT customer_id, created_at::DATE AS order_day, upper(product) AS product
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND product IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS baskets FROM contents
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_baskets,
       a.baskets AS a_baskets, b.baskets AS b_baskets,
       count(*) * (SELECT count(DISTINCT (customer_id, order_day)) FROM contents)
           / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b USING (customer_id, order_day)
WHERE a.product < b.product
GROUP BY a.product, b.product, a.baskets, b.baskets
HAVING count(*) >= 2
