-- A full rebuild of the monthly product KPIs, marking the months that have a newly received line.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount,
        greatest(order_items.received_at, shop_orders.received_at) >= TIMESTAMP '2025-03-01' AS is_new
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
), months AS (
    SELECT strftime(order_date, '%Y-%m') AS mes, product_id,
        count(DISTINCT customer_id) AS clientes_unicos, count(*) AS num_pedidos,
        sum(amount)::DOUBLE / count(amount) AS ticket_medio, sum(amount)::DOUBLE AS total_mensual,
        bool_or(is_new) AS has_new
    FROM sale_lines
    GROUP BY ALL
)
SELECT * EXCLUDE (has_new), bool_or(has_new) OVER (PARTITION BY mes) AS refreshed FROM months
