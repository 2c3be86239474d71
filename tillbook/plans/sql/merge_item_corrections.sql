-- The order lines, each once, after their latest corrections.
WITH winners AS (
    SELECT * FROM item_corrections
    WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY corrected_at DESC, correction_id DESC) = 1
)
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount, correction_id
FROM winners
WHERE change_type = 'upsert'
UNION
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount, NULL
FROM order_items ANTI JOIN winners USING (order_item_id)
