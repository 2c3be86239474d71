-- Nearest-rank percentiles of order value per month and store.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE amount IS NOT NULL AND order_date IS NOT NULL
), tickets AS (
    SELECT strftime(order_date, '%Y-%m') AS month, store_id, order_id, sum(amount) AS ticket FROM sale_lines GROUP BY ALL
), in_order AS (
    SELECT month, store_id, count(*) AS n_orders, list(ticket ORDER BY ticket) AS tickets FROM tickets GROUP BY ALL
)
SELECT month, store_id, n_orders,
    tickets[(25 * n_orders + 99) // 100] AS p25, tickets[(50 * n_orders + 99) // 100] AS p50,
    tickets[(75 * n_orders + 99) // 100] AS p75, tickets[(99 * n_orders + 99) // 100] AS p99
FROM in_order
