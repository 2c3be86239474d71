-- All product sets in at least twenty baskets, grown one product at a time.
WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
), held AS (
    SELECT order_id, [product_id] AS items FROM baskets QUALIFY count(*) OVER (PARTITION BY product_id) >= 20
    UNION ALL
    SELECT order_id, list_append(items, product_id)
    FROM held JOIN baskets USING (order_id)
    WHERE product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_id) >= 20
)
SELECT array_to_string(items, ',') AS products, len(items)::INT AS n_products, count(*) AS n_baskets,
    count(*) / (SELECT count(DISTINCT order_id) FROM baskets) AS support
FROM held
WHERE len(items) > 1
GROUP BY items
