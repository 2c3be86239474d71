-- The sale lines as they were sent, in version 'old', and as the corrections leave them, in version 'new'.
WITH winners AS (
    SELECT * FROM item_corrections
    WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY corrected_at DESC, correction_id DESC) = 1
), versions AS (
    SELECT 'old' AS version, order_id, product_id, quantity, unit_price FROM order_items
    UNION ALL
    SELECT 'new', order_id, product_id, quantity, unit_price FROM order_items ANTI JOIN winners USING (order_item_id)
    UNION ALL
    SELECT 'new', order_id, product_id, quantity, unit_price FROM winners WHERE change_type = 'upsert'
)
SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
FROM versions JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
