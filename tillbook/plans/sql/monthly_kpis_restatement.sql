-- The monthly product figures that differ before and after the corrections.
WITH kpis AS (
    SELECT version, strftime(order_date, '%Y-%m') AS mes, product_id,
        count(DISTINCT customer_id) AS customers, count(*) AS lines, sum(amount) AS total
    FROM ({sale_lines_before_and_after_corrections})
    GROUP BY ALL
)
SELECT coalesce(o.mes, n.mes) AS mes, coalesce(o.product_id, n.product_id) AS product_id,
    CASE WHEN o.lines IS NULL THEN 'entered' WHEN n.lines IS NULL THEN 'left' ELSE 'changed' END AS change,
    o.customers AS old_customers, o.lines AS old_lines, o.total AS old_total,
    n.customers AS new_customers, n.lines AS new_lines, n.total AS new_total
FROM (SELECT * FROM kpis WHERE version = 'old') o
FULL JOIN (SELECT * FROM kpis WHERE version = 'new') n
    ON o.mes IS NOT DISTINCT FROM n.mes AND o.product_id = n.product_id
WHERE o.customers IS DISTINCT FROM n.customers OR o.lines IS DISTINCT FROM n.lines OR o.total IS DISTINCT FROM n.total
