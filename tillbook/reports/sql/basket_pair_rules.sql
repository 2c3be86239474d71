-- Support, confidence and lift of the pairs in at least five baskets, by brute force.
WITH baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
), pairs AS (
    SELECT x.product_id AS a, y.product_id AS b, count(*) AS together
    FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id < y.product_id
    GROUP BY ALL
    HAVING together >= 5
), holding AS (
    SELECT product_id, count(*) AS n FROM baskets GROUP BY ALL
)
SELECT a AS product_a, b AS product_b, together AS n_baskets,
    together / (SELECT count(DISTINCT order_id) FROM baskets) AS support,
    together / x.n AS confidence_a_b, together / y.n AS confidence_b_a,
    together * (SELECT count(DISTINCT order_id) FROM baskets) / (x.n * y.n) AS lift
FROM pairs JOIN holding x ON x.product_id = a JOIN holding y ON y.product_id = b
