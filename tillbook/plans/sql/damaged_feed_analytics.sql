-- Each store's daily lines and takings from the distinct uploads, in which a damaged field costs only what follows it.
WITH files AS (
    SELECT feed, string_split_regex(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM (SELECT DISTINCT feed, body FROM feed_files)
), sound AS (
    SELECT feed, regexp_extract(unnest(lines[2:]) || ',', '^(("([^"]|"")*"|[^",]*),)*') AS leading_fields
    FROM files
    WHERE feed = 'orders' AND lines[1] = 'order_id,customer_id,store_id,order_date,payment_method'
        OR feed = 'order_items' AND lines[1] = 'order_item_id,order_id,product_id,quantity,unit_price,discount'
), split AS (
    SELECT feed,
        [
            trim(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), ' ')
            FOR field IN regexp_extract_all(leading_fields, '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS f
    FROM sound
), typed AS (
    SELECT *, [if(regexp_full_match(field, '[0-9]+'), try_cast(field AS BIGINT), NULL) FOR field IN f] AS ids FROM split
), headers AS (
    SELECT ids[1] AS order_id, ids[3] AS store_id,
        CASE WHEN regexp_full_match(f[4], '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?') AND f[4] NOT LIKE '0000%'
            THEN try_cast(left(f[4], 10) AS DATE) END AS order_date
    FROM typed
    WHERE feed = 'orders'
), items AS (
    SELECT ids[2] AS order_id, ids[3] AS product_id,
        if(regexp_full_match(f[4], '-?[0-9]+'), try_cast(f[4] AS INTEGER), NULL) AS quantity,
        if(regexp_full_match(f[5], '-?[0-9]+(\.[0-9]{1,2})?'), try_cast(f[5] AS DECIMAL(12, 2)), NULL) AS unit_price
    FROM typed
    WHERE feed = 'order_items'
)
SELECT store_id, order_date, count(*) AS n_lines,
    coalesce(sum(quantity::DECIMAL(24, 0) * unit_price), 0)::DOUBLE AS ventas_dia
FROM items JOIN headers USING (order_id) JOIN shop_products USING (product_id)
GROUP BY ALL
