-- Each store's monthly figures, share of the chain and rank.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE amount IS NOT NULL AND order_date IS NOT NULL
), months AS (
    SELECT strftime(order_date, '%Y-%m') AS month, store_id, store_name, city, sum(amount) AS revenue,
        count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_id) AS n_customers
    FROM sale_lines LEFT JOIN shop_stores USING (store_id)
    GROUP BY ALL
)
SELECT *, revenue::DOUBLE / n_orders AS avg_ticket,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY month), 0)::DOUBLE AS chain_share,
    (rank() OVER (PARTITION BY month ORDER BY revenue DESC))::INT AS ranking
FROM months
