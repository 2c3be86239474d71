-- Each store day against the store's previous 30 calendar days.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE order_date IS NOT NULL
), days AS (
    SELECT store_id, order_date, sum(amount) AS total FROM sale_lines GROUP BY ALL
), judged AS (
    SELECT *, count(total) OVER history AS n, sum(total) OVER history AS earlier,
        earlier::DOUBLE / n AS mean, stddev_samp(total) OVER history AS sd,
        coalesce((total * n - earlier)::DOUBLE > 2 * n * sd, false) AS is_high
    FROM days
    WINDOW history AS (
        PARTITION BY store_id ORDER BY order_date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT store_id, order_date, coalesce(total::DOUBLE, 0) AS ventas_dia, coalesce(mean, 0) AS media_30d,
    coalesce(sd, 0) AS desviacion_30d, CASE WHEN is_high THEN 'SI' ELSE 'NO' END AS is_outlier
FROM judged
