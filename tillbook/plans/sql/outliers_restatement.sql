-- The store days whose takings or flag differ before and after the corrections.
WITH days AS (
    SELECT version, store_id, order_date, sum(amount) AS total
    FROM ({sale_lines_before_and_after_corrections})
    GROUP BY ALL
), judged AS (
    SELECT *, count(total) OVER history AS n_days, sum(total) OVER history AS earlier,
        stddev_samp(total) OVER history AS sd,
        coalesce((total * n_days - earlier)::DOUBLE > 2 * n_days * sd, false) AS is_high
    FROM days
    WINDOW history AS (
        PARTITION BY version, store_id ORDER BY order_date NULLS FIRST ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
    )
)
SELECT coalesce(o.store_id, n.store_id) AS store_id, coalesce(o.order_date, n.order_date) AS order_date,
    CASE WHEN o.version IS NULL THEN 'entered' WHEN n.version IS NULL THEN 'left' ELSE 'changed' END AS change,
    o.total AS old_total, o.is_high AS old_is_high, n.total AS new_total, n.is_high AS new_is_high
FROM (SELECT * FROM judged WHERE version = 'old') o
FULL JOIN (SELECT * FROM judged WHERE version = 'new') n
    ON o.store_id IS NOT DISTINCT FROM n.store_id AND o.order_date IS NOT DISTINCT FROM n.order_date
WHERE o.total IS DISTINCT FROM n.total OR o.is_high IS DISTINCT FROM n.is_high
