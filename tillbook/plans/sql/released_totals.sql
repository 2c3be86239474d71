-- The period, product or store, and total of every row in release 1, of the lines before March 2025, and 2, of all.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount, order_items.received_at AS line_received_at
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
), released AS (
    SELECT 1 AS release, * FROM sale_lines WHERE line_received_at < TIMESTAMP '2025-03-01'
    UNION ALL
    SELECT 2, * FROM sale_lines
), top_products AS (
    SELECT release, order_date::VARCHAR AS period, product_id AS entity_id, sum(amount) AS total
    FROM released
    GROUP BY release, order_date, product_id
    QUALIFY rank() OVER (PARTITION BY release, order_date ORDER BY sum(amount) DESC NULLS LAST) <= 10
)
SELECT 'consulta_a_top_productos' AS result_table, * FROM top_products
UNION ALL
SELECT 'consulta_b_kpis_mensuales', release, strftime(order_date, '%Y-%m') AS mes, product_id, sum(amount)
FROM released
GROUP BY release, mes, product_id
UNION ALL
SELECT 'consulta_c_outliers', release, order_date::VARCHAR, store_id, coalesce(sum(amount), 0)
FROM released
GROUP BY release, order_date, store_id
