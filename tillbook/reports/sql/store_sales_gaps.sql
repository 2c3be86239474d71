-- Runs of days of the trading period on which a store has no order.
WITH calendar AS (
    SELECT store_id, unnest(generate_series(DATE '2024-01-01', DATE '2025-03-31', INTERVAL 1 DAY))::DATE AS order_date
    FROM shop_stores
), silent AS (
    SELECT *, order_date - (row_number() OVER (PARTITION BY store_id ORDER BY order_date))::INT AS run
    FROM calendar ANTI JOIN shop_orders USING (store_id, order_date)
)
SELECT store_id, min(order_date) AS first_date, max(order_date) AS last_date, count(*)::INT AS n_days,
    max(order_date) = DATE '2025-03-31' AS ongoing
FROM silent
GROUP BY store_id, run
