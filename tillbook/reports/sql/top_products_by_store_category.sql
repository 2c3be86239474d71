-- Each store's ten leading products per month and category, with their rank in the chain.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE amount IS NOT NULL AND order_date IS NOT NULL AND store_id IS NOT NULL
), by_store AS (
    SELECT strftime(order_date, '%Y-%m') AS month, store_id, product_id, category, sum(amount) AS revenue
    FROM sale_lines
    GROUP BY ALL
), chain AS (
    SELECT month, product_id, (rank() OVER (PARTITION BY month, category ORDER BY sum(revenue) DESC))::INT AS chain_ranking
    FROM by_store
    GROUP BY month, category, product_id
)
SELECT by_store.*, (rank() OVER (PARTITION BY month, store_id, category ORDER BY revenue DESC))::INT AS store_ranking,
    chain_ranking
FROM by_store JOIN chain USING (month, product_id)
QUALIFY store_ranking <= 10
