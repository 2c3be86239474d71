-- Repeat buyers and the days between their purchases, per product.
WITH purchases AS (
    SELECT DISTINCT customer_id, product_id, order_date
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE quantity > 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
), gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id, product_id ORDER BY order_date) AS gap
    FROM purchases
)
SELECT product_id, count(DISTINCT customer_id) AS n_buyers,
    count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS n_repeat_buyers, count(gap) AS n_gaps,
    avg(gap) AS mean_gap_days, median(gap::DOUBLE) AS median_gap_days
FROM gaps
GROUP BY product_id
