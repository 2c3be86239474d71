-- The daily top ten in the types of its serving table.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
), totals AS (
    SELECT order_date, product_id, product_name, sum(quantity)::BIGINT AS unidades, sum(amount) AS total
    FROM sale_lines
    GROUP BY ALL
)
SELECT order_date, product_id, left(product_name, 255) AS product_name, try_cast(unidades AS INT) AS unidades,
    try_cast(total AS DECIMAL(15, 2)) AS importe_total,
    (rank() OVER (PARTITION BY order_date ORDER BY total DESC NULLS LAST))::INT AS ranking
FROM totals
QUALIFY ranking <= 10
