-- The change in each category's sales from the month before, split into four effects. Amounts are in cents.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE amount IS NOT NULL AND quantity > 0 AND order_date IS NOT NULL
), sold AS (
    SELECT product_id, category, date_trunc('month', order_date) AS month,
        sum(quantity) AS units, (sum(amount) * 100)::HUGEINT AS cents
    FROM sale_lines
    GROUP BY ALL
), paired AS (
    SELECT coalesce(x.month, y.month + INTERVAL 1 MONTH) AS month, coalesce(x.category, y.category) AS category,
        x.cents AS now, y.cents AS before,
        sign(y.cents) * ((2 * abs(y.cents) * x.units + y.units) // (2 * y.units)) AS at_prev_price
    FROM sold x FULL JOIN sold y ON x.product_id = y.product_id AND x.month = y.month + INTERVAL 1 MONTH
)
SELECT strftime(month, '%Y-%m') AS month, category,
    coalesce(sum(before), 0) * 0.01 AS prev_revenue,
    coalesce(sum(now - at_prev_price), 0) * 0.01 AS price_effect,
    coalesce(sum(at_prev_price - before), 0) * 0.01 AS volume_effect,
    coalesce(sum(now) FILTER (before IS NULL), 0) * 0.01 AS new_products,
    coalesce(sum(-before) FILTER (now IS NULL), 0) * 0.01 AS lost_products,
    coalesce(sum(now), 0) * 0.01 AS revenue
FROM paired
WHERE paired.month > (SELECT min(month) FROM sold) AND paired.month <= (SELECT max(month) FROM sold)
GROUP BY ALL
