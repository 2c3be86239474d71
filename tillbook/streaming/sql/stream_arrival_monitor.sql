-- Late, future and undated orders per hour of arrival and store.
SELECT date_trunc('hour', received_at) AS window_start, store_id, count(*) AS n_orders,
    count(*) FILTER (received_at::DATE > order_date) AS n_late,
    count(*) FILTER (received_at::DATE < order_date) AS n_future,
    count(*) FILTER (order_date IS NULL) AS n_undated,
    max(received_at::DATE - order_date)::INT AS max_lag_days
FROM shop_orders
GROUP BY ALL
