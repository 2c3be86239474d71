-- Every row of the three result tables, stacked.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
), days AS (
    SELECT store_id, order_date, sum(amount) AS total FROM sale_lines GROUP BY ALL
), judged AS (
    SELECT *, count(total) OVER history AS n, sum(total) OVER history AS earlier,
        earlier::DOUBLE / n AS mean, stddev_samp(total) OVER history AS sd,
        coalesce((total * n - earlier)::DOUBLE > 2 * n * sd, false) AS is_high
    FROM days
    WINDOW history AS (
        PARTITION BY store_id ORDER BY order_date NULLS FIRST ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
    )
)
SELECT 'consulta_a_top_productos' AS result_table, order_date::VARCHAR AS period, product_id AS entity_id,
    sum(amount)::DOUBLE AS total,
    (rank() OVER (PARTITION BY order_date ORDER BY sum(amount) DESC NULLS LAST))::INT AS ranking,
    NULL::BIGINT AS customers, NULL::VARCHAR AS is_outlier
FROM sale_lines
GROUP BY order_date, product_id
QUALIFY ranking <= 10
UNION ALL
SELECT 'consulta_b_kpis_mensuales', strftime(order_date, '%Y-%m') AS mes, product_id, sum(amount)::DOUBLE,
    NULL, count(DISTINCT customer_id), NULL
FROM sale_lines
GROUP BY mes, product_id
UNION ALL
SELECT 'consulta_c_outliers', order_date::VARCHAR, store_id, coalesce(total, 0)::DOUBLE,
    NULL, NULL, CASE WHEN is_high THEN 'SI' ELSE 'NO' END
FROM judged
