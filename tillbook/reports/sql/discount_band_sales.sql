-- Lines, units and revenue per category and depth of discount.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE amount IS NOT NULL
), bands AS (
    SELECT category,
        CASE
            WHEN discount IS NULL THEN 'unknown'
            WHEN discount < 0 OR discount > 0.35 THEN 'invalid'
            WHEN discount = 0 THEN 'none'
            WHEN discount <= 0.10 THEN 'low'
            WHEN discount <= 0.20 THEN 'medium'
            ELSE 'high'
        END AS band,
        count(*) AS n_lines, sum(quantity)::BIGINT AS units, sum(amount) AS revenue
    FROM sale_lines
    GROUP BY ALL
)
SELECT *, units / n_lines AS units_per_line, n_lines / sum(n_lines) OVER (PARTITION BY category) AS line_share
FROM bands
