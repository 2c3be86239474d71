-- Orders without a date, dated after their arrival, or dated more than 90 days before it.
WITH booked AS (
    SELECT order_id, sum(quantity::DECIMAL(24, 0) * unit_price) AS total
    FROM order_items JOIN shop_products USING (product_id)
    GROUP BY ALL
)
SELECT order_id, store_id, order_date, received_at::DATE AS likely_date,
    CASE
        WHEN order_date IS NULL THEN 'undated'
        WHEN order_date > likely_date THEN 'future'
        WHEN order_date < likely_date - 90 THEN 'too_old'
    END AS fault,
    coalesce(total, 0) AS revenue
FROM shop_orders LEFT JOIN booked USING (order_id)
WHERE fault IS NOT NULL
