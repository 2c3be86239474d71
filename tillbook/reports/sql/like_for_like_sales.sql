-- Growth over the days on which a store also traded 52 weeks earlier, per store and for the chain.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE amount IS NOT NULL
), days AS (
    SELECT store_id, order_date, sum(amount) AS total FROM sale_lines GROUP BY ALL
)
SELECT strftime(x.order_date, '%Y-%m') AS month, x.store_id, count(*) AS n_days,
    sum(x.total) AS revenue, sum(y.total) AS prev_year_revenue,
    (revenue - prev_year_revenue)::DOUBLE / nullif(abs(prev_year_revenue), 0) AS growth
FROM days x JOIN days y ON x.store_id = y.store_id AND x.order_date = y.order_date + 364
GROUP BY GROUPING SETS ((month, x.store_id), (month))
