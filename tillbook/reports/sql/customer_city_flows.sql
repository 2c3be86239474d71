-- Orders, customers and revenue by the customer's town and the store's town.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE amount IS NOT NULL
), flows AS (
    SELECT nullif(lower(trim(c.city, ' ')), '') AS customer_city, nullif(lower(trim(s.city, ' ')), '') AS store_city,
        count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_id) AS n_customers, sum(amount) AS revenue
    FROM sale_lines
    LEFT JOIN (SELECT DISTINCT * FROM shop_customers) c USING (customer_id)
    LEFT JOIN shop_stores s USING (store_id)
    GROUP BY ALL
)
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY customer_city), 0)::DOUBLE AS share FROM flows
