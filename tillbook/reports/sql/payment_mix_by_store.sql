-- Daily takings per store by payment method, with the month so far.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE amount IS NOT NULL AND order_date IS NOT NULL
), days AS (
    SELECT store_id, order_date,
        coalesce(sum(amount) FILTER (method = 'card'), 0) AS card,
        coalesce(sum(amount) FILTER (method = 'cash'), 0) AS cash,
        coalesce(sum(amount) FILTER (method = 'transfer'), 0) AS transfer,
        coalesce(sum(amount) FILTER (method = 'bizum'), 0) AS bizum,
        sum(amount) AS total
    FROM (SELECT *, lower(trim(payment_method, ' ')) AS method FROM sale_lines)
    GROUP BY ALL
)
SELECT store_id, order_date, card, cash, transfer, bizum, total - card - cash - transfer - bizum AS other, total,
    sum(total) OVER (PARTITION BY store_id, date_trunc('month', order_date) ORDER BY order_date) AS month_to_date
FROM days
