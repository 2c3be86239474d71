-- Distinct customers per store on each trading day and over the 30 days ending then.
WITH days AS (
    SELECT DISTINCT store_id, order_date FROM shop_orders WHERE store_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT d.store_id, d.order_date, count(DISTINCT customer_id) FILTER (o.order_date = d.order_date) AS customers_day,
    count(DISTINCT customer_id) AS customers_30d
FROM days d JOIN shop_orders o ON o.store_id = d.store_id AND o.order_date BETWEEN d.order_date - 29 AND d.order_date
GROUP BY d.store_id, d.order_date
