-- The monthly category figures in the types of their serving table.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
), lookup AS (
    SELECT category, (row_number() OVER (ORDER BY category))::INT AS category_id
    FROM (SELECT DISTINCT category FROM shop_products WHERE category IS NOT NULL)
), months AS (
    SELECT strftime(order_date, '%Y-%m') AS mes, category_id, count(DISTINCT customer_id)::INT AS clientes_unicos,
        count(*)::INT AS num_pedidos, count(amount) AS n, sum(amount) AS total
    FROM sale_lines LEFT JOIN lookup USING (category)
    GROUP BY ALL
)
SELECT mes, category_id, clientes_unicos, num_pedidos,
    try_cast((sign(total) * (((abs(total) * 200)::HUGEINT + n) // (2 * n)))::DECIMAL(30, 0) * 0.01 AS DECIMAL(15, 2))
        AS ticket_medio,
    try_cast(total AS DECIMAL(15, 2)) AS facturacion_mensual
FROM months
