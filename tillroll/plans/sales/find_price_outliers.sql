WITH priced AS (
    SELECT order_id, upper(product) AS product, unit_price AS price FROM shop_orders
), medians AS (
    SELECT product, median(price::DECIMAL(24, 4)) AS middle
    FROM priced
    WHERE price > 0
    GROUP BY product
)
SELECT order_id, product, price::DOUBLE AS unit_price, middle::DOUBLE AS median_price,
       if(price > middle, 'high', 'low') AS direction
FROM priced JOIN medians USING (product)
WHERE price > 3 * middle OR 3 * price < middle
