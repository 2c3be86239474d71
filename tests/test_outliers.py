import math
import random
import statistics
from collections import Counter
from fractions import Fraction

import pytest

from tests.comparison import assert_same_rows, query
from tests.shop import day
from tillbook import reports


def add_daily_sales(shop, prices, store=1):
    for offset, price in enumerate(prices):
        shop.sale(price, day(offset), store=store)


def collect_outlier_results(report_df):
    return [
        tuple(row)
        for row in report_df.orderBy("order_date")
        .select(report_df.columns[-3:])
        .collect()
    ]


def test_outlier_check_requires_two_prior_days_and_excludes_current_day(spark, shop):
    add_daily_sales(shop, [5, 5, 5, 6, 5])
    expected = [
        (0, 0, "NO"),
        (5, 0, "NO"),
        (5, 0, "NO"),
        (5, 0, "SI"),
        (5.25, 0.5, "NO"),
    ]
    assert (
        collect_outlier_results(reports.outliers_daily_store(spark, shop.save()))
        == expected
    )


def test_null_statistics_are_filled_only_after_flagging(spark, shop):
    add_daily_sales(shop, [1, None, 900])
    assert collect_outlier_results(
        reports.outliers_daily_store(spark, shop.save())
    ) == [(0, 0, "NO"), (1, 0, "NO"), (1, 0, "NO")]


def test_day_exactly_at_threshold_is_not_flagged(spark, shop):
    add_daily_sales(shop, ["0.70"] * 12, store=1)
    add_daily_sales(shop, ["0.30", "0.10", "0.20", "0.40"], store=2)
    add_daily_sales(shop, ["0.30", "0.10", "0.20", "0.41"], store=3)
    outliers_df = reports.outliers_daily_store(spark, shop.save()).filter(
        "is_outlier = 'SI'"
    )
    assert [row.store_id for row in outliers_df.collect()] == [3]


def test_rolling_window_covers_thirty_days_with_sales(spark, shop):
    add_daily_sales(shop, [1000, *range(1, 32)])
    last_row = collect_outlier_results(
        reports.outliers_daily_store(spark, shop.save())
    )[-1]
    assert last_row == (15.5, pytest.approx(statistics.stdev(range(1, 31))), "NO")


def test_extreme_value_has_no_effect_after_leaving_window(spark, shop):
    shop.sale("9999999999.99", day(-1), quantity=2**31 - 1)
    add_daily_sales(shop, ["0.10"] * 30 + ["0.11"])
    assert collect_outlier_results(reports.outliers_daily_store(spark, shop.save()))[
        -1
    ] == (0.1, 0, "SI")


def test_calendar_window_advances_over_days_without_sales(spark, shop):
    for offset, price in [(0, 10), (31, 20), (61, 30)]:
        shop.sale(price, day(offset))
    data_dir = shop.save()
    assert [
        mean
        for mean, *_ in collect_outlier_results(
            reports.outliers_daily_store(spark, data_dir)
        )
    ] == [0, 10, 15]
    assert [
        mean
        for mean, *_ in collect_outlier_results(
            reports.outliers_calendar_30d(spark, data_dir)
        )
    ] == [0, 0, 20]


def test_simulated_stores_preserve_totals_and_apply_outlier_threshold(
    spark, awkward_data
):
    rows = (
        reports.outliers_simulated_store(spark, awkward_data)
        .orderBy("order_date")
        .collect()
    )
    expected_sql = """SELECT order_date, count(*), coalesce(sum(quantity::DECIMAL(24, 0) * unit_price), 0)::DOUBLE
        FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id) GROUP BY 1"""
    by_date = {
        row.order_date: [other for other in rows if other.order_date == row.order_date]
        for row in rows
    }
    totals = [
        (dt, sum(r.n_lines for r in group), sum(r.ventas_dia for r in group))
        for dt, group in by_date.items()
    ]
    assert_same_rows(totals, query(awkward_data, expected_sql))
    assert_same_rows(
        rows, reports.outliers_simulated_store(spark, awkward_data).collect()
    )
    for row in rows:
        if row.desviacion_30d:
            assert (row.is_outlier == "SI") == (
                row.ventas_dia > row.media_30d + 2 * row.desviacion_30d
            )


def test_simulated_stores_stay_balanced_with_heavily_duplicated_line(spark, shop):
    for i in range(2000):
        shop.sale(1, day(i % 40))
    shop.line(order=1, copies=1003)
    lines_per_store = Counter()
    for row in reports.outliers_simulated_store(spark, shop.save()).collect():
        lines_per_store[row.store_id] += row.n_lines
    assert (
        sorted(lines_per_store) == [1, 2, 3, 4, 5] and lines_per_store.total() == 3003
    )
    assert all(
        abs(n - 3003 / 5) <= 3 * math.sqrt(3003) for n in lines_per_store.values()
    )


def test_later_lines_do_not_change_earlier_simulated_store_assignments(spark, shop):
    def collect_first_day():
        return (
            reports.outliers_simulated_store(spark, shop.save())
            .filter(f"order_date = '{day(0)}'")
            .collect()
        )

    for i in range(4000):
        shop.sale(1, day(i % 100))
    shop.line(order=1, copies=50)
    before = collect_first_day()
    shop.line(shop.order(day(300)), copies=2000)
    assert_same_rows(collect_first_day(), before)


def clip(values):
    n_iterations, remaining = 0, [Fraction(value) for value in values]
    while len(remaining) > 1:
        mean, variance = statistics.mean(remaining), statistics.variance(remaining)
        inliers = [
            value
            for value in remaining
            if value <= mean or (value - mean) ** 2 <= 9 * variance
        ]
        if inliers == remaining:
            break
        n_iterations, remaining = n_iterations + 1, inliers
    stddev = statistics.stdev(remaining) if len(remaining) > 1 else None
    return (
        len(values),
        len(values) - len(remaining),
        n_iterations,
        float(statistics.mean(remaining)),
        stddev,
    )


def test_clipped_baseline_matches_iterative_sigma_clipping(spark, shop):
    rng = random.Random(1)
    series = [
        [7],
        [3, 3, 3],
        [1] * 40 + [4**n for n in range(1, 16)],
        [1] * 40 + [90, 90],
    ]
    series += [[int(rng.paretovariate(0.8)) for _ in range(90)] for _ in range(6)]
    for store, values in enumerate(series):
        add_daily_sales(shop, values, store)
    expected = [(store, *clip(values)) for store, values in enumerate(series)]
    assert max(row[3] for row in expected) > 10
    assert_same_rows(
        reports.store_baseline_clipped(spark, shop.save()).collect(), expected
    )
