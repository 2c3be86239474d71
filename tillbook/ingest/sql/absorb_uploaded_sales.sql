-- The accepted lines of the two sales feeds by month of their id's first arrival: repeats, stored and added ones.
WITH accepted AS (
    SELECT 'orders' AS feed, file_id, order_id AS id FROM ({load_orders_csv}) WHERE status = 'ok'
    UNION ALL
    SELECT 'order_items', file_id, order_item_id FROM ({load_order_items_csv}) WHERE status = 'ok'
), stored AS (
    SELECT 'orders' AS feed, order_id AS id FROM shop_orders
    UNION
    SELECT 'order_items', order_item_id FROM order_items
), ids AS (
    SELECT feed, id, min(received_at) AS first_arrival, count(*) AS copies
    FROM accepted JOIN feed_files USING (feed, file_id)
    GROUP BY ALL
)
SELECT ids.feed, strftime(first_arrival, '%Y-%m') AS received_month, sum(copies)::BIGINT AS n_accepted,
    sum(copies - 1)::BIGINT AS n_repeats, count(stored.id) AS n_stored, count(*) - count(stored.id) AS n_added
FROM ids LEFT JOIN stored ON ids.feed = stored.feed AND ids.id = stored.id
GROUP BY ALL
