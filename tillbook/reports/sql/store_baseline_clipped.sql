-- Each store's days after repeatedly removing those more than three deviations above the mean.
WITH RECURSIVE sale_lines AS (
    SELECT *, quantity::DECIMAL(24, 0) * unit_price AS amount
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE amount IS NOT NULL AND order_date IS NOT NULL AND store_id IS NOT NULL
), days AS (
    SELECT store_id, order_date, (sum(amount) * 100)::DOUBLE AS cents FROM sale_lines GROUP BY ALL
), passes AS (
    SELECT store_id, count(*) AS n_days, 0 AS n_rounds, list(cents) AS remaining FROM days GROUP BY store_id
    UNION ALL
    SELECT store_id, n_days, n_rounds + 1, kept
    FROM (
        SELECT *, list_avg(remaining) + 3 * coalesce(list_stddev_samp(remaining), 0) AS ceiling,
            [cents FOR cents IN remaining IF cents <= ceiling] AS kept
        FROM passes
    )
    WHERE len(kept) < len(remaining)
)
SELECT store_id, n_days, n_days - len(remaining) AS n_removed, n_rounds,
    list_avg(remaining) / 100 AS baseline_mean, list_stddev_samp(remaining) / 100 AS baseline_sd
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY store_id)
