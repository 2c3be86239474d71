-- Each order line once.
SELECT DISTINCT * FROM order_items
