-- Each day's returns of a customer and product against all their lines of it up to that day.
WITH lines AS (
    SELECT customer_id, product_id, order_date, quantity::BIGINT AS quantity, unit_price
    FROM (SELECT DISTINCT * FROM order_items) JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), returns AS (
    SELECT customer_id, product_id, order_date, sum(-quantity)::BIGINT AS units_returned,
        coalesce(sum(-quantity::DECIMAL(24, 0) * unit_price), 0) AS refund, max(unit_price) AS price_refunded
    FROM lines
    WHERE quantity < 0
    GROUP BY ALL
), histories AS (
    SELECT r.*, sum(l.quantity) AS balance, max(l.order_date) FILTER (l.quantity > 0) AS last_purchase_date,
        last(l.unit_price ORDER BY l.order_date, l.unit_price) FILTER (l.quantity > 0 AND l.unit_price IS NOT NULL)
            AS price_paid
    FROM returns r JOIN lines l
        ON r.customer_id = l.customer_id AND r.product_id = l.product_id AND r.order_date >= l.order_date
    GROUP BY ALL
)
SELECT customer_id, product_id, order_date, units_returned, refund, last_purchase_date, price_paid,
    CASE WHEN last_purchase_date IS NULL THEN 'no_purchase'
        WHEN balance < least(min(balance) OVER earlier_returns, 0) THEN 'more_than_bought'
        WHEN price_refunded > price_paid THEN 'over_refund' ELSE 'ok' END AS verdict
FROM histories
WINDOW earlier_returns AS (
    PARTITION BY customer_id, product_id ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
