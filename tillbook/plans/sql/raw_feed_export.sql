-- Control totals of every exported column, computed from the tables with empty text taken as null.
WITH feeds (feed, header) AS (
    VALUES
        ('customers', 'customer_id,email,city,signup_date'),
        ('products', 'product_id,product_name,category,list_price'),
        ('stores', 'store_id,store_name,city'),
        ('orders', 'order_id,customer_id,store_id,order_date,payment_method'),
        ('order_items', 'order_item_id,order_id,product_id,quantity,unit_price,discount')
), declared AS (
    SELECT feed, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position
    FROM (SELECT feed, string_split(header, ',') AS names FROM feeds)
), records (feed, fields) AS (
    SELECT 'customers', [
        customer_id::VARCHAR, email::VARCHAR, city::VARCHAR, signup_date::VARCHAR
    ] FROM shop_customers
    UNION ALL
    SELECT 'products', [
        product_id::VARCHAR, product_name::VARCHAR, category::VARCHAR, list_price::VARCHAR
    ] FROM shop_products
    UNION ALL
    SELECT 'stores', [
        store_id::VARCHAR, store_name::VARCHAR, city::VARCHAR
    ] FROM shop_stores
    UNION ALL
    SELECT 'orders', [
        order_id::VARCHAR, customer_id::VARCHAR, store_id::VARCHAR, order_date::VARCHAR, payment_method::VARCHAR
    ] FROM shop_orders
    UNION ALL
    SELECT 'order_items', [
        order_item_id::VARCHAR, order_id::VARCHAR, product_id::VARCHAR, quantity::VARCHAR, unit_price::VARCHAR,
        discount::VARCHAR
    ] FROM order_items
), cells AS (
    SELECT feed, position, nullif(field, '') AS cell, true AS present
    FROM (SELECT feed, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS field FROM records)
)
SELECT feed, column_name, position, count(present) AS n_rows, count(present) - count(cell) AS n_null,
    count(DISTINCT cell) AS n_distinct,
    CASE WHEN column_name IN ('email', 'city', 'product_name', 'category', 'store_name', 'payment_method')
        THEN coalesce(sum(length(cell)), 0)::BIGINT END AS n_chars
FROM declared LEFT JOIN cells USING (feed, position)
GROUP BY feed, column_name, position
