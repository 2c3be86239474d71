-- Violations of the key, link and lines-per-order rules.
SELECT 'order_items' AS table_name, 'unique_key' AS rule, count(*) AS checked,
    count(*) - count(DISTINCT order_item_id) AS violations
FROM order_items
UNION ALL
SELECT 'shop_orders', 'unique_key', count(*),
    count(*) - count(DISTINCT order_id)
FROM shop_orders
UNION ALL
SELECT 'shop_products', 'unique_key', count(*),
    count(*) - count(DISTINCT product_id)
FROM shop_products
UNION ALL
SELECT 'shop_customers', 'unique_key', count(*),
    count(*) - count(DISTINCT customer_id)
FROM shop_customers
UNION ALL
SELECT 'shop_stores', 'unique_key', count(*),
    count(*) - count(DISTINCT store_id)
FROM shop_stores
UNION ALL
SELECT 'shop_orders', 'customer_exists', count(*),
    count(*) - count(*) FILTER (customer_id IN (SELECT customer_id FROM shop_customers))
FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'store_exists', count(*),
    count(*) - count(*) FILTER (store_id IN (SELECT store_id FROM shop_stores))
FROM shop_orders
UNION ALL
SELECT 'order_items', 'order_exists', count(*),
    count(*) - count(*) FILTER (order_id IN (SELECT order_id FROM shop_orders))
FROM order_items
UNION ALL
SELECT 'order_items', 'product_exists', count(*),
    count(*) - count(*) FILTER (product_id IN (SELECT product_id FROM shop_products))
FROM order_items
UNION ALL
SELECT 'shop_orders', 'has_items', count(*),
    count(*) - count(*) FILTER (order_id IN (SELECT order_id FROM order_items))
FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'max_items', count(*),
    count(*) FILTER (order_id IN (SELECT order_id FROM order_items GROUP BY 1 HAVING count(DISTINCT order_item_id) > 6))
FROM shop_orders
