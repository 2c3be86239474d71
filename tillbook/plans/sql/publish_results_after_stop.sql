-- Readers see the release of the earlier lines while the next is stopped, and all lines after its restart.
WITH published AS (
    SELECT *, if(release = 1, 'stopped', 'restarted') AS moment FROM ({released_totals})
), names AS (
    SELECT unnest(['consulta_a_top_productos', 'consulta_b_kpis_mensuales', 'consulta_c_outliers']) AS result_table
)
SELECT moment, result_table, count(release) AS n_rows, coalesce(sum(total), 0)::DOUBLE AS total
FROM (SELECT unnest(['stopped', 'restarted']) AS moment, result_table FROM names)
LEFT JOIN published USING (moment, result_table)
GROUP BY moment, result_table
