-- Revenue against the list price of each sale's day, per month and category.
WITH sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE amount IS NOT NULL AND order_date IS NOT NULL
), prices AS (
    SELECT product_id, valid_from, arg_max(list_price, change_id) AS price
    FROM price_changes
    WHERE valid_from IS NOT NULL AND list_price IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT strftime(order_date, '%Y-%m') AS month, category, count(*) AS n_lines, count(*) - count(price) AS n_unpriced,
        coalesce(sum(quantity::DECIMAL(24, 0) * price), 0) AS list_value,
        coalesce(sum(amount) FILTER (price IS NOT NULL), 0) AS revenue
    FROM sale_lines l ASOF LEFT JOIN prices p ON l.product_id = p.product_id AND l.order_date >= p.valid_from
    GROUP BY ALL
)
SELECT *, list_value - revenue AS markdown FROM months
