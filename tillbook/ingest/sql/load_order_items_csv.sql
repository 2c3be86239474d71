-- The status and typed fields of every uploaded line of the order_items feed.
WITH files AS (
    SELECT *, string_split_regex(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM feed_files
    WHERE feed = 'order_items'
), numbered AS (
    SELECT file_id, received_at, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM files
    WHERE lines[1] = 'order_item_id,order_id,product_id,quantity,unit_price,discount'
), split AS (
    SELECT *,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            nullif(trim(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), ' '), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS f
    FROM numbered
    WHERE line_no > 1 AND line <> ''
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS order_item_id,
        CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS order_id,
        CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN try_cast(f[3] AS BIGINT) END AS product_id,
        CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN try_cast(f[4] AS INT) END AS quantity,
        CASE WHEN regexp_full_match(f[5], '-?[0-9]+(\.[0-9]{1,2})?') THEN try_cast(f[5] AS DECIMAL(12, 2)) END
            AS unit_price,
        CASE WHEN regexp_full_match(f[6], '-?[0-9]+(\.[0-9]{1,3})?') THEN try_cast(f[6] AS DECIMAL(4, 3)) END
            AS discount
    FROM split
), judged AS (
    SELECT *,
        CASE
            WHEN len(f) IS DISTINCT FROM 6 THEN 'bad_shape'
            WHEN order_item_id IS NULL
                OR f[2] IS NOT NULL AND order_id IS NULL
                OR f[3] IS NOT NULL AND product_id IS NULL
                OR f[4] IS NOT NULL AND quantity IS NULL
                OR f[5] IS NOT NULL AND unit_price IS NULL
                OR f[6] IS NOT NULL AND discount IS NULL THEN 'bad_value'
            ELSE 'ok'
        END AS status
    FROM typed
)
SELECT file_id, line_no, status, order_item_id, order_id, product_id, quantity, unit_price, discount
FROM judged
WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_id, line_no, status FROM judged WHERE status <> 'ok'
