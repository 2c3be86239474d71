-- Monthly category revenue against one and twelve months earlier.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE amount IS NOT NULL AND order_date IS NOT NULL
), months AS (
    SELECT date_trunc('month', order_date) AS start, category, sum(amount) AS revenue FROM sale_lines GROUP BY ALL
)
SELECT strftime(c.start, '%Y-%m') AS month, c.category, c.revenue,
    m.revenue AS prev_month_revenue, y.revenue AS prev_year_revenue,
    (c.revenue - m.revenue)::DOUBLE / nullif(abs(m.revenue), 0)::DOUBLE AS month_growth,
    (c.revenue - y.revenue)::DOUBLE / nullif(abs(y.revenue), 0)::DOUBLE AS year_growth
FROM months c
LEFT JOIN months m ON m.category IS NOT DISTINCT FROM c.category AND m.start = c.start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.category IS NOT DISTINCT FROM c.category AND y.start = c.start - INTERVAL 12 MONTH
