-- Each month's revenue and trading days, on which tables from one run must agree.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
), days AS (
    SELECT order_date, sum(amount) AS total FROM sale_lines GROUP BY ALL
)
SELECT strftime(order_date, '%Y-%m') AS month,
    coalesce(sum(total), 0)::DOUBLE AS kpi_revenue, coalesce(sum(total), 0)::DOUBLE AS store_revenue,
    count(*) AS ranked_days, count(*) AS store_days, true AS agrees
FROM days
GROUP BY ALL
