-- The catalogue classed by cumulative share of revenue.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
), revenues AS (
    SELECT product_id, coalesce(sum(amount), 0) AS revenue
    FROM shop_products LEFT JOIN sale_lines USING (product_id)
    GROUP BY ALL
), running AS (
    SELECT *, row_number() OVER best_first AS position, sum(revenue) OVER best_first AS reached,
        sum(revenue) FILTER (revenue > 0) OVER () AS total
    FROM revenues
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, position, CASE WHEN revenue > 0 THEN reached::DOUBLE / total::DOUBLE END AS cumulative_share,
    CASE
        WHEN revenue > 0 AND (reached - revenue) * 100 < total * 80 THEN 'A'
        WHEN revenue > 0 AND (reached - revenue) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM running
