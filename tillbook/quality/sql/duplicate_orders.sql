-- Orders with the very same lines as an earlier one of their customer, store and day, compared as sorted lists.
WITH contents AS (
    SELECT order_id, customer_id, store_id, order_date, o.received_at, count(*) AS n_lines,
        coalesce(sum(quantity::DECIMAL(24, 0) * unit_price), 0) AS total,
        list_sort(list({'product': product_id, 'quantity': quantity, 'price': unit_price})) AS lines
    FROM (SELECT DISTINCT * FROM order_items) JOIN shop_orders o USING (order_id)
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, first_value(order_id) OVER alike AS duplicate_of, customer_id, store_id, order_date, n_lines, total
FROM contents
WINDOW alike AS (PARTITION BY customer_id, store_id, order_date, lines ORDER BY received_at, order_id)
QUALIFY order_id <> duplicate_of
