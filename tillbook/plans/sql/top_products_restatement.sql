-- The daily top-ten entries that differ before and after the corrections.
WITH totals AS (
    SELECT version, order_date, product_id, sum(amount) AS total
    FROM ({sale_lines_before_and_after_corrections})
    GROUP BY ALL
), leaders AS (
    SELECT *, (rank() OVER (PARTITION BY version, order_date ORDER BY total DESC NULLS LAST))::INT AS ranking
    FROM totals
    QUALIFY ranking <= 10
)
SELECT coalesce(o.order_date, n.order_date) AS order_date, coalesce(o.product_id, n.product_id) AS product_id,
    CASE WHEN o.ranking IS NULL THEN 'entered' WHEN n.ranking IS NULL THEN 'left' ELSE 'changed' END AS change,
    o.ranking AS old_ranking, o.total AS old_total, n.ranking AS new_ranking, n.total AS new_total
FROM (SELECT * FROM leaders WHERE version = 'old') o
FULL JOIN (SELECT * FROM leaders WHERE version = 'new') n
    ON o.order_date IS NOT DISTINCT FROM n.order_date AND o.product_id = n.product_id
WHERE o.ranking IS DISTINCT FROM n.ranking OR o.total IS DISTINCT FROM n.total
