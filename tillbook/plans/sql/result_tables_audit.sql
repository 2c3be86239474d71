-- Size, gaps, date range and grand total of the three result tables.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
), top_products AS (
    SELECT order_date::VARCHAR AS period, sum(amount) AS total
    FROM sale_lines
    GROUP BY order_date, product_id
    QUALIFY rank() OVER (PARTITION BY order_date ORDER BY sum(amount) DESC NULLS LAST) <= 10
), published AS (
    SELECT 'consulta_a_top_productos' AS result_table, *, true AS present FROM top_products
    UNION ALL
    SELECT 'consulta_b_kpis_mensuales', strftime(order_date, '%Y-%m') AS mes, sum(amount), true
    FROM sale_lines
    GROUP BY mes, product_id
    UNION ALL
    SELECT 'consulta_c_outliers', order_date::VARCHAR, coalesce(sum(amount), 0), true
    FROM sale_lines
    GROUP BY order_date, store_id
), names AS (
    SELECT unnest(['consulta_a_top_productos', 'consulta_b_kpis_mensuales', 'consulta_c_outliers']) AS result_table
)
SELECT result_table, count(present) AS n_rows, count(present) - count(period) AS null_periods,
    count(present) - count(total) AS null_totals, min(period) AS first_period, max(period) AS last_period,
    sum(total)::DOUBLE AS total
FROM names LEFT JOIN published USING (result_table)
GROUP BY result_table
