-- Product days more than two deviations above the previous 30 calendar days, missing days being zero.
WITH sale_lines AS (
    SELECT *
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE quantity IS NOT NULL AND order_date IS NOT NULL
), days AS (
    SELECT product_id, order_date, sum(quantity) AS sold FROM sale_lines GROUP BY ALL
), judged AS (
    SELECT *, (count(*) OVER history)::INT AS selling_days, sum(sold) OVER history AS total,
        30 * sum(sold * sold) OVER history - total * total AS spread
    FROM days
    WINDOW history AS (
        PARTITION BY product_id ORDER BY order_date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT product_id, order_date, sold::BIGINT AS units, selling_days, total / 30 AS mean_units,
    sqrt(spread / (30 * 29)) AS sd_units
FROM judged
WHERE selling_days >= 10 AND 30 * sold > total AND (30 * sold - total) * (30 * sold - total) * 29 > 4 * 30 * spread
