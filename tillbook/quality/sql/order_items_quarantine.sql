-- The lines that break a rule, with all their reasons.
SELECT order_item_id, i.order_id, i.product_id,
    concat_ws(
        ',',
        CASE WHEN o.order_id IS NULL THEN 'order' END,
        CASE WHEN p.product_id IS NULL THEN 'product' END,
        CASE WHEN o.order_id IS NOT NULL AND order_date IS NULL THEN 'date' END,
        CASE WHEN quantity IS NULL OR quantity < 1 THEN 'quantity' END,
        CASE WHEN unit_price IS NULL OR unit_price < 0 THEN 'price' END,
        CASE WHEN discount IS NULL OR discount < 0 OR discount > 0.35 THEN 'discount' END
    ) AS reasons,
    count(*) AS copies
FROM order_items i
LEFT JOIN shop_orders o ON o.order_id = i.order_id
LEFT JOIN shop_products p ON p.product_id = i.product_id
WHERE reasons <> ''
GROUP BY ALL
