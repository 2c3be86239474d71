-- Unbroken runs of days in the daily top ten.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE amount IS NOT NULL AND order_date IS NOT NULL
), leaders AS (
    SELECT order_date, product_id, sum(amount) AS total,
        (rank() OVER (PARTITION BY order_date ORDER BY sum(amount) DESC))::INT AS ranking
    FROM sale_lines
    GROUP BY order_date, product_id
    QUALIFY ranking <= 10
), runs AS (
    SELECT *, order_date - (row_number() OVER (PARTITION BY product_id ORDER BY order_date))::INT AS run FROM leaders
)
SELECT product_id, min(order_date) AS first_date, max(order_date) AS last_date, count(*)::INT AS n_days,
    min(ranking) AS best_ranking, sum(total) AS revenue
FROM runs
GROUP BY product_id, run
