-- Connected components of the strong co-purchase links, by reachability.
WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
), pairs AS (
    SELECT x.product_id AS a, y.product_id AS b, count(*) AS together
    FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id < y.product_id
    GROUP BY ALL
    HAVING together >= 3
), holding AS (
    SELECT product_id, count(*) AS n FROM baskets GROUP BY ALL
), links AS (
    SELECT unnest([a, b]) AS product_id, unnest([b, a]) AS neighbour
    FROM pairs JOIN holding x ON x.product_id = a JOIN holding y ON y.product_id = b
    WHERE together * 50 >= x.n + y.n - together
), reached AS (
    SELECT product_id, product_id AS origin FROM links
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (product_id) WHERE origin < neighbour
), members AS (
    SELECT product_id, min(origin) AS group_id FROM reached GROUP BY ALL
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, count(*) AS n_links
FROM members JOIN links USING (product_id)
GROUP BY product_id, group_id
