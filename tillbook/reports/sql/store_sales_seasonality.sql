-- Each store's daily sales with their centred weekly mean, the weekday's index and the sales adjusted by it.
WITH sold AS (
    SELECT store_id, order_date, sum(quantity::DECIMAL(24, 0) * unit_price) AS sales
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE store_id IS NOT NULL AND order_date BETWEEN '2024-01-01' AND '2025-03-31'
    GROUP BY ALL
    HAVING sales IS NOT NULL
), calendar AS (
    SELECT store_id, unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM sold
    GROUP BY store_id
), days AS (
    SELECT store_id, order_date, coalesce(sales, 0) AS sales FROM calendar LEFT JOIN sold USING (store_id, order_date)
), weeks AS (
    SELECT x.*, if(count(*) = 7, sum(y.sales), NULL) AS week_total, dayofweek(x.order_date) AS weekday
    FROM days x JOIN days y ON x.store_id = y.store_id AND abs(x.order_date - y.order_date) <= 3
    GROUP BY x.store_id, x.order_date, x.sales
), indexes AS (
    SELECT store_id, weekday, sum(sales)::DOUBLE / (sum(week_total)::DOUBLE / 7) AS weekday_index
    FROM weeks
    WHERE week_total IS NOT NULL
    GROUP BY ALL
    HAVING sum(week_total) > 0
)
SELECT store_id, order_date, sales, week_total::DOUBLE / 7 AS trend, weekday_index,
    if(weekday_index > 0, sales::DOUBLE / weekday_index, NULL) AS adjusted_sales
FROM weeks LEFT JOIN indexes USING (store_id, weekday)
