-- Each order's size, value and leading product.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE amount IS NOT NULL
), products AS (
    SELECT order_id, product_id, count(*) AS n, sum(quantity) AS quantity, sum(amount) AS amount
    FROM sale_lines
    GROUP BY order_id, product_id
)
SELECT order_id, order_date, store_id, customer_id, coalesce(sum(n), 0)::BIGINT AS n_lines,
    count(product_id) AS n_products, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS total,
    first(product_id ORDER BY amount DESC, product_id) AS top_product_id
FROM shop_orders LEFT JOIN products USING (order_id)
GROUP BY ALL
