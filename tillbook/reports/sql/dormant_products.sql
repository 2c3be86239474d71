-- Products without a sale in the 120 days before the report day.
WITH sale_lines AS (
    SELECT product_id, store_id, order_date, quantity
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE quantity > 0 AND order_date <= DATE '2025-03-31'
)
SELECT product_id, category, max(order_date) AS last_sale_date, (DATE '2025-03-31' - max(order_date))::INT AS idle_days,
    coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT store_id) AS n_stores
FROM shop_products LEFT JOIN sale_lines USING (product_id)
GROUP BY product_id, category
HAVING count(*) FILTER (order_date >= DATE '2024-12-01') = 0
