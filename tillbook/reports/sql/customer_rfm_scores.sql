-- Grades from 1 to 5 by the share of customers who are strictly worse.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE amount IS NOT NULL AND customer_id IS NOT NULL AND order_date <= DATE '2025-03-31'
), customers AS (
    SELECT customer_id, (DATE '2025-03-31' - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS frequency, sum(amount) AS monetary
    FROM sale_lines
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
