-- Lines whose price differs from their day's list price less their discount by more than rounding explains.
WITH prices AS (
    SELECT product_id, valid_from, arg_max(list_price, change_id) AS price
    FROM price_changes
    WHERE valid_from IS NOT NULL AND list_price IS NOT NULL
    GROUP BY ALL
), priced AS (
    SELECT DISTINCT order_item_id, l.product_id, unit_price, quantity, price,
        round(price::DECIMAL(24, 2) * (1 - discount), 2)::DECIMAL(15, 2) AS expected_price
    FROM (SELECT * FROM order_items JOIN shop_orders USING (order_id) WHERE order_date IS NOT NULL) l
    ASOF JOIN prices p ON l.product_id = p.product_id AND l.order_date >= p.valid_from
)
SELECT order_item_id, product_id, unit_price, expected_price,
    (unit_price - expected_price)::DECIMAL(15, 2) AS difference,
    (quantity::DECIMAL(20, 0) * difference)::DECIMAL(38, 2) AS overcharge
FROM priced
WHERE abs(difference) > 0.0005 * price + 0.01
