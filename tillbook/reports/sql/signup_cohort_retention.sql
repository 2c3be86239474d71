-- Buyers and spend of each signup month's accounts, by months since signup.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE amount IS NOT NULL AND order_date IS NOT NULL
), accounts AS (
    SELECT customer_id, signup_date, strftime(signup_date, '%Y-%m') AS cohort,
        count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (SELECT DISTINCT * FROM shop_customers WHERE signup_date IS NOT NULL)
), activity AS (
    SELECT cohort, date_diff('month', signup_date, order_date)::INT AS month_offset, cohort_size,
        count(DISTINCT customer_id) AS n_active, sum(amount) AS revenue
    FROM sale_lines JOIN accounts USING (customer_id)
    WHERE order_date >= signup_date
    GROUP BY ALL
)
SELECT cohort, month_offset, cohort_size, n_active, n_active / cohort_size AS retention, revenue,
    (sum(revenue) OVER (PARTITION BY cohort ORDER BY month_offset))::DOUBLE / cohort_size AS value_per_customer
FROM activity
