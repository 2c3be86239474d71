-- Each flagged store day's categories against their mean over the day's history.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE amount IS NOT NULL AND order_date IS NOT NULL AND store_id IS NOT NULL
), days AS (
    SELECT store_id, order_date, sum(amount) AS total FROM sale_lines GROUP BY ALL
), judged AS (
    SELECT *, count(total) OVER history AS n, sum(total) OVER history AS earlier,
        earlier::DOUBLE / n AS mean, stddev_samp(total) OVER history AS sd,
        coalesce((total * n - earlier)::DOUBLE > 2 * n * sd, false) AS is_high,
        min(order_date) OVER history AS history_start
    FROM days
    WINDOW history AS (
        PARTITION BY store_id ORDER BY order_date NULLS FIRST ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
    )
), compared AS (
    SELECT j.store_id, j.order_date, l.category, j.n,
        coalesce(sum(amount) FILTER (l.order_date = j.order_date), 0) AS revenue,
        coalesce(sum(amount) FILTER (l.order_date < j.order_date), 0) AS before
    FROM judged j JOIN sale_lines l ON l.store_id = j.store_id AND l.order_date BETWEEN j.history_start AND j.order_date
    WHERE j.is_high
    GROUP BY ALL
)
SELECT store_id, order_date, category, revenue, before::DOUBLE / n AS baseline,
    (revenue * n - before)::DOUBLE / n AS excess,
    (rank() OVER (PARTITION BY store_id, order_date ORDER BY revenue * n - before DESC))::INT AS driver_rank
FROM compared
