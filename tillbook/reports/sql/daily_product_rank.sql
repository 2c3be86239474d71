-- Every product's revenue rank on every day it sold.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
), totals AS (
    SELECT order_date, product_id, product_name, sum(quantity)::BIGINT AS unidades, sum(amount) AS total
    FROM sale_lines
    GROUP BY ALL
)
SELECT order_date, product_id, product_name, unidades, total::DOUBLE AS importe_total,
    rank() OVER (PARTITION BY order_date ORDER BY total DESC NULLS LAST) AS ranking
FROM totals
