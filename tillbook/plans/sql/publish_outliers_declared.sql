-- The store outlier report in the types of its serving table.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
), days AS (
    SELECT store_id, order_date, sum(amount) AS total FROM sale_lines GROUP BY ALL
), judged AS (
    SELECT *, count(total) OVER history AS n, sum(total) OVER history AS earlier,
        earlier::DOUBLE / n AS mean, stddev_samp(total) OVER history AS sd,
        coalesce((total * n - earlier)::DOUBLE > 2 * n * sd, false) AS is_high,
        stddev_samp(total * 100) OVER history AS sd_cents
    FROM days
    WINDOW history AS (
        PARTITION BY store_id ORDER BY order_date NULLS FIRST ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
    )
)
SELECT store_id, order_date, try_cast(coalesce(total, 0) AS DECIMAL(15, 2)) AS ventas_dia,
    try_cast(
        coalesce(sign(earlier) * (((abs(earlier) * 200)::HUGEINT + n) // (2 * n)), 0)::DECIMAL(30, 0) * 0.01
        AS DECIMAL(15, 2)
    ) AS media_30d,
    try_cast(coalesce(floor(sd_cents + 0.500000001), 0)::DECIMAL(30, 0) * 0.01 AS DECIMAL(15, 2)) AS desviacion_30d,
    CASE WHEN is_high THEN 'YES' ELSE 'NO' END AS is_outlier
FROM judged
