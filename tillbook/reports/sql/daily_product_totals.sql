-- Units and revenue per day and product.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
)
SELECT order_date, product_id, product_name, sum(quantity)::BIGINT AS unidades, sum(amount)::DOUBLE AS importe_total
FROM sale_lines
GROUP BY ALL
