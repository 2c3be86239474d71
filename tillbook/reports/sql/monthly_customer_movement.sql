-- New, retained, returning and lapsed customers of every month.
WITH visits AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS start
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), linked AS (
    SELECT start, date_diff('month', lag(start) OVER in_turn, start) AS since,
        date_diff('month', start, lead(start) OVER in_turn) AS until
    FROM visits
    WINDOW in_turn AS (PARTITION BY customer_id ORDER BY start)
), moves AS (
    SELECT start, CASE WHEN since IS NULL THEN 'new' WHEN since = 1 THEN 'retained' ELSE 'returned' END AS kind
    FROM linked
    UNION ALL
    SELECT (start + INTERVAL 1 MONTH)::DATE, 'lapsed' FROM linked WHERE until IS DISTINCT FROM 1
), months AS (
    SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH))::DATE AS start FROM visits
)
SELECT strftime(start, '%Y-%m') AS month, count(*) FILTER (kind <> 'lapsed') AS n_active,
    count(*) FILTER (kind = 'new') AS n_new, count(*) FILTER (kind = 'retained') AS n_retained,
    count(*) FILTER (kind = 'returned') AS n_returned, count(*) FILTER (kind = 'lapsed') AS n_lapsed
FROM months LEFT JOIN moves USING (start)
GROUP BY ALL
