-- Revenue, units and distinct orders for every subset of month, city and category.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE amount IS NOT NULL AND order_date IS NOT NULL
), placed AS (
    SELECT *, strftime(order_date, '%Y-%m') AS month FROM sale_lines LEFT JOIN shop_stores USING (store_id)
)
SELECT grouping(month, city, category)::INT AS level, month, city, category,
    sum(amount) AS revenue, sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS n_orders
FROM placed
GROUP BY CUBE (month, city, category)
HAVING count(*) > 0
