-- The alerts that stand once all lines have arrived.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE amount IS NOT NULL AND order_date IS NOT NULL AND store_id IS NOT NULL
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
SELECT store_id, order_date, total::DOUBLE AS ventas_dia, mean AS media_30d, sd AS desviacion_30d
FROM judged
WHERE is_high
