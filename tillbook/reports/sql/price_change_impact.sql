-- Units in the 28 days before and from each change of a list price, and the arc elasticity.
WITH sale_lines AS (
    SELECT * FROM order_items JOIN shop_orders USING (order_id) WHERE quantity > 0
), prices AS (
    SELECT product_id, valid_from, arg_max(list_price, change_id) AS new_price,
        lag(new_price) OVER (PARTITION BY product_id ORDER BY valid_from) AS old_price
    FROM price_changes SEMI JOIN shop_products USING (product_id)
    WHERE valid_from IS NOT NULL AND list_price IS NOT NULL
    GROUP BY product_id, valid_from
), compared AS (
    SELECT product_id, valid_from, old_price, new_price,
        coalesce(sum(quantity) FILTER (order_date - valid_from BETWEEN -28 AND -1), 0)::BIGINT AS units_before,
        coalesce(sum(quantity) FILTER (order_date - valid_from BETWEEN 0 AND 27), 0)::BIGINT AS units_after
    FROM prices LEFT JOIN sale_lines USING (product_id)
    WHERE old_price <> new_price AND valid_from - 28 >= '2024-01-01' AND valid_from + 27 <= '2025-03-31'
    GROUP BY ALL
)
SELECT *,
    ((units_after - units_before) / nullif(units_after + units_before, 0))
        / ((new_price - old_price)::DOUBLE / nullif(new_price + old_price, 0)) AS elasticity
FROM compared
