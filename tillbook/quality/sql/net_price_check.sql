-- Lines whose price differs from the list price less their discount by more than rounding explains.
WITH priced AS (
    SELECT DISTINCT order_item_id, product_id, unit_price, quantity, list_price,
        round(list_price::DECIMAL(24, 2) * (1 - discount), 2)::DECIMAL(15, 2) AS expected_price
    FROM order_items JOIN shop_products USING (product_id)
)
SELECT order_item_id, product_id, unit_price, expected_price, (unit_price - expected_price)::DECIMAL(15, 2) AS difference,
    (quantity::DECIMAL(20, 0) * difference)::DECIMAL(38, 2) AS overcharge
FROM priced
WHERE abs(difference) > 0.0005 * list_price + 0.01
