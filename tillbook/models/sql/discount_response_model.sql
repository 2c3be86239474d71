-- The least-squares line of quantity on discount per category, from exact integer sums.
WITH sale_lines AS (
    SELECT category, quantity::HUGEINT AS y, (discount * 1000)::HUGEINT AS x
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE quantity >= 1 AND discount BETWEEN 0 AND 0.35
), sums AS (
    SELECT category, count(*) AS n_lines, avg(x) AS mean_x, avg(y) AS mean_y,
        nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0)::DOUBLE AS xx,
        nullif(count(*) * sum(y * y) - sum(y) * sum(y), 0)::DOUBLE AS yy,
        (count(*) * sum(x * y) - sum(x) * sum(y))::DOUBLE AS xy
    FROM sale_lines
    GROUP BY category
)
SELECT category, n_lines, mean_y - xy / xx * mean_x AS intercept, 1000 * xy / xx AS slope,
    xy * xy / (xx * yy) AS r_squared
FROM sums
