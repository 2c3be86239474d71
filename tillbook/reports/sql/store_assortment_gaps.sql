-- Each category's twenty leading products of the last 120 days, for the stores that sold the category without them.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE amount IS NOT NULL AND quantity > 0 AND store_id IS NOT NULL
        AND order_date BETWEEN '2024-12-02' AND '2025-03-31'
), leaders AS (
    SELECT category, product_id, sum(amount) AS chain_revenue,
        sum(chain_revenue) OVER (PARTITION BY category) AS chain_takings,
        (row_number() OVER (PARTITION BY category ORDER BY chain_revenue DESC, product_id))::INT AS chain_ranking
    FROM sale_lines
    GROUP BY category, product_id
    QUALIFY chain_ranking <= 20
), shelves AS (
    SELECT store_id, category, sum(amount) AS takings FROM sale_lines GROUP BY ALL
)
SELECT store_id, product_id, leaders.category, chain_ranking, chain_revenue,
    chain_revenue::DOUBLE * takings::DOUBLE / nullif(chain_takings, 0)::DOUBLE AS expected_revenue
FROM shelves
JOIN leaders ON shelves.category IS NOT DISTINCT FROM leaders.category
ANTI JOIN sale_lines USING (store_id, product_id)
