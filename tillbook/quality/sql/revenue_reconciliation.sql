-- Every raw line in the first bucket that applies, by month of arrival.
WITH bucketed AS (
    SELECT strftime(i.received_at, '%Y-%m') AS received_month, quantity::DECIMAL(24, 0) * unit_price AS charged,
        CASE
            WHEN o.order_id IS NULL THEN 'no_order'
            WHEN p.product_id IS NULL THEN 'no_product'
            WHEN row_number() OVER (PARTITION BY order_item_id) > 1 THEN 'repeat'
            WHEN quantity IS NULL OR unit_price IS NULL THEN 'no_amount'
            WHEN order_date IS NULL THEN 'no_date'
            ELSE 'clean'
        END AS bucket
    FROM order_items i
    LEFT JOIN shop_orders o ON o.order_id = i.order_id
    LEFT JOIN shop_products p ON p.product_id = i.product_id
)
SELECT received_month, bucket, count(*) AS n_rows, coalesce(sum(charged), 0) AS amount
FROM bucketed
GROUP BY ALL
