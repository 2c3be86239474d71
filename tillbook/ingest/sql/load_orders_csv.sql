-- The status and typed fields of every uploaded line of the orders feed.
WITH files AS (
    SELECT *, string_split_regex(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM feed_files
    WHERE feed = 'orders'
), numbered AS (
    SELECT file_id, received_at, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM files
    WHERE lines[1] = 'order_id,customer_id,store_id,order_date,payment_method'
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
        CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS order_id,
        CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS customer_id,
        CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN try_cast(f[3] AS BIGINT) END AS store_id,
        CASE WHEN regexp_full_match(f[4], '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?') AND f[4] NOT LIKE '0000%'
            THEN try_cast(left(f[4], 10) AS DATE) END AS order_date,
        f[5] AS payment_method
    FROM split
), judged AS (
    SELECT *,
        CASE
            WHEN len(f) IS DISTINCT FROM 5 THEN 'bad_shape'
            WHEN order_id IS NULL
                OR f[2] IS NOT NULL AND customer_id IS NULL
                OR f[3] IS NOT NULL AND store_id IS NULL THEN 'bad_id'
            ELSE 'ok'
        END AS status
    FROM typed
)
SELECT file_id, line_no, status, order_id, customer_id, store_id, order_date, payment_method
FROM judged
WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_id, line_no, status FROM judged WHERE status <> 'ok'
