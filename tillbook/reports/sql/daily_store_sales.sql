-- Daily takings per store, with the mean and deviation of its previous 30 selling days.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
), days AS (
    SELECT store_id, order_date, sum(amount) AS ventas_dia FROM sale_lines GROUP BY ALL
)
SELECT *, count(ventas_dia) OVER history AS n_history, avg(ventas_dia) OVER history AS media_30d,
    stddev_samp(ventas_dia) OVER history AS desviacion_30d
FROM days
WINDOW history AS (PARTITION BY store_id ORDER BY order_date NULLS FIRST ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
