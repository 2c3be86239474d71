-- Per-line and per-order figures per month and category, whatever the case, padding and accents of its name.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
), official AS (
    SELECT unnest(['Despensa', 'Droguería', 'Papelería', 'Jardín', 'Ferretería', 'Óptica', 'Calzado', 'Música']) AS name
)
SELECT strftime(order_date, '%Y-%m') AS mes, name AS category,
    count(DISTINCT customer_id) AS clientes_unicos, count(*) AS num_lineas, count(DISTINCT order_id) AS num_pedidos,
    sum(amount)::DOUBLE / count(amount) AS importe_medio_linea,
    sum(amount)::DOUBLE / count(DISTINCT order_id) AS ticket_medio,
    sum(amount)::DOUBLE AS total_mensual
FROM sale_lines LEFT JOIN official ON strip_accents(lower(trim(category, ' '))) = strip_accents(lower(name))
GROUP BY ALL
