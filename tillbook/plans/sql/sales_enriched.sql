-- Every sale line with its order, product, amount and month.
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount,
    customer_id, store_id, order_date, payment_method, product_name, category, list_price,
    (quantity::DECIMAL(24, 0) * unit_price)::DOUBLE AS importe_total, strftime(order_date, '%Y-%m') AS mes
FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
