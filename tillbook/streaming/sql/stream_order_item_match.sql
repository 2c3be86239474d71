-- Lines per day of arrival, by whether their header came within 24 hours of them.
SELECT i.received_at::DATE AS received_date,
    CASE WHEN o.received_at BETWEEN i.received_at - INTERVAL 24 HOUR AND i.received_at + INTERVAL 24 HOUR
        THEN 'matched' ELSE 'unmatched' END AS status,
    count(*) AS n_lines, coalesce(sum(quantity::DECIMAL(24, 0) * unit_price), 0) AS amount
FROM order_items i LEFT JOIN shop_orders o USING (order_id)
GROUP BY ALL
