-- The status and typed fields of every uploaded line of the products feed.
WITH files AS (
    SELECT *, string_split_regex(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM feed_files
    WHERE feed = 'products'
), numbered AS (
    SELECT file_id, received_at, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM files
    WHERE lines[1] = 'product_id,product_name,category,list_price'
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
        CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS product_id,
        f[2] AS product_name,
        f[3] AS category,
        CASE WHEN regexp_full_match(f[4], '-?[0-9]+(\.[0-9]{1,2})?') THEN try_cast(f[4] AS DECIMAL(12, 2)) END
            AS list_price
    FROM split
), judged AS (
    SELECT *,
        CASE
            WHEN len(f) IS DISTINCT FROM 4 THEN 'bad_shape'
            WHEN product_id IS NULL
                OR f[4] IS NOT NULL AND list_price IS NULL THEN 'bad_value'
            ELSE 'ok'
        END AS status
    FROM typed
)
SELECT file_id, line_no, status, product_id, product_name, category, list_price
FROM judged
WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_id, line_no, status FROM judged WHERE status <> 'ok'
