-- Each month's revenue by the days it took to reach head office.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount,
        greatest(order_items.received_at, shop_orders.received_at)::DATE AS known_on
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE amount IS NOT NULL AND order_date IS NOT NULL
), steps AS (
    SELECT strftime(order_date, '%Y-%m') AS month, (known_on - order_date)::INT AS lag_days,
        count(*) AS n_lines, sum(amount) AS revenue
    FROM sale_lines
    GROUP BY ALL
)
SELECT *, (sum(revenue) OVER (PARTITION BY month ORDER BY lag_days))::DOUBLE
    / nullif(sum(revenue) OVER (PARTITION BY month), 0)::DOUBLE AS known_share
FROM steps
