-- Size, line count, status and original of every delivered file.
WITH headers (feed, header) AS (
    VALUES
        ('orders', 'order_id,customer_id,store_id,order_date,payment_method'),
        ('order_items', 'order_item_id,order_id,product_id,quantity,unit_price,discount'),
        ('products', 'product_id,product_name,category,list_price'),
        ('customers', 'customer_id,email,city,signup_date'),
        ('stores', 'store_id,store_name,city')
), files AS (
    SELECT *, string_split_regex(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines,
        first_value(file_id) OVER (PARTITION BY feed, body ORDER BY received_at, file_id) AS original
    FROM feed_files
)
SELECT file_id, feed, coalesce(strlen(body), 0) AS n_bytes,
    coalesce(len([line FOR line IN lines[2:] IF line <> '']), 0) AS n_lines,
    CASE
        WHEN body IS NULL OR lines = [''] THEN 'empty'
        WHEN lines[1] IS DISTINCT FROM header THEN 'bad_header'
        WHEN NOT ends_with(body, chr(10)) THEN 'cut_off'
        ELSE 'ok'
    END AS status,
    CASE WHEN body IS NOT NULL THEN nullif(original, file_id) END AS duplicate_of
FROM files LEFT JOIN headers USING (feed)
