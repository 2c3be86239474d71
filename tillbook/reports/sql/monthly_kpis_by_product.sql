-- Unique customers, lines, mean line amount and revenue per month and product.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
)
SELECT strftime(order_date, '%Y-%m') AS mes, product_id,
    count(DISTINCT customer_id) AS clientes_unicos, count(*) AS num_pedidos,
    sum(amount)::DOUBLE / count(amount) AS ticket_medio, sum(amount)::DOUBLE AS total_mensual
FROM sale_lines
GROUP BY ALL
