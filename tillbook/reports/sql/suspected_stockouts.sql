-- Pauses between a product's selling days that its usual pace makes very unlikely.
WITH days AS (
    SELECT product_id, order_date, sum(quantity) AS units
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE quantity > 0 AND order_date BETWEEN '2024-01-01' AND '2025-03-31'
    GROUP BY ALL
), paces AS (
    SELECT product_id, count(*) AS selling_days, sum(units) AS total, max(order_date) - min(order_date) + 1 AS span
    FROM days
    GROUP BY ALL
), pauses AS (
    SELECT x.product_id, y.order_date + 1 AS first_date, x.order_date - 1 AS last_date,
        (last_date - first_date + 1)::INT AS n_days
    FROM days x ASOF JOIN days y ON x.product_id = y.product_id AND x.order_date > y.order_date
)
SELECT product_id, first_date, last_date, n_days,
    pow(1 - selling_days / (span - n_days + 2), n_days) AS chance,
    total / (span - n_days) * n_days AS missed_units
FROM pauses JOIN paces USING (product_id)
WHERE chance < 0.001 AND n_days > 0
    AND least(pow(1 - (selling_days - 2) / (span - 2), n_days), pow(1 - n_days / (span - 2), selling_days - 2)) < 0.001
