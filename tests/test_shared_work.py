"""Tests for jobs that build several tables from one join: scans, shuffles and handling of edge-case rows."""

import json
import re
from pathlib import Path

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.shop import day, write_rows
from tillbook import plans
from tillbook.business import LATEST_MONTH_START
from tillbook.catalog import equivalent_sql
from tillbook.operators.joins import build_range_filter
from tillbook.sources.tables import ID, create_literal_df, build_schema
from tillbook.streaming.live_reports import LiveTopProducts


@pytest.fixture(autouse=True)
def shuffled_joins(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def odd_shop(shop):
    shop.product(1, name=None)
    shop.product(2, name="")
    shop.line(shop.order(on=None, store=None, customer=None), price=3, copies=2)
    order_id = shop.order(day(0))
    shop.line(order_id, price=None)
    shop.line(order_id, quantity=None)
    shop.line(shop.order(day(1)), product=2, price="9999999999.99", quantity=2**31 - 1)
    for join_keys in [
        (None, 1),
        (order_id, None),
        (99, None),
        (99, 1),
        (order_id, 99),
        (99, 99),
    ]:
        shop.line(*join_keys, copies=2)
    return shop


def capture_query_plans(spark, action):
    """Run an action and return its result and the physical plan of each query it ran, read from Spark's event log."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).iterdir()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as event_log:
        event_log.seek(0, 2)
        result = action()
        listener_bus.waitUntilEmpty()
        start_events = [
            json.loads(line)
            for line in event_log
            if b"SparkListenerSQLExecutionStart" in line[:100]
        ]
    return result, [event["physicalPlanDescription"] for event in start_events]


def test_publish_after_stop_builds_both_releases_from_one_join(spark, odd_shop):
    odd_shop.line(order=1, price=7, at=LATEST_MONTH_START, copies=2)
    odd_shop.line(odd_shop.order(day(2), at=LATEST_MONTH_START))
    data_dir = odd_shop.save()
    result_df, query_plans = capture_query_plans(
        spark, lambda: plans.publish_results_after_stop(spark, data_dir)
    )
    assert_matches_sql(
        result_df, equivalent_sql("publish_results_after_stop"), data_dir
    )
    assert [
        sum(f"{table}.parquet" in plan for plan in query_plans)
        for table in ("order_items", "shop_orders")
    ] == [1, 1]


def test_line_received_at_cutoff_appears_only_in_second_release(spark, shop):
    shop.product(1)
    shop.line(shop.order(), price=7, at=LATEST_MONTH_START, copies=2)
    result_df = plans.publish_results_after_stop(spark, shop.save()).drop(
        "result_table"
    )
    assert_same_rows(
        result_df.collect(), [("stopped", 0, 0.0), ("restarted", 1, 14.0)] * 3
    )


def test_batch_without_sale_lines_does_not_recount_previous_batch(
    spark, shop, tmp_path, output
):
    shop.sale(5)
    shop.line(order=None)
    shop.line(order=99)
    for batch_index, line in enumerate(shop.rows["order_items"]):
        write_rows(
            tmp_path / "order_items" / str(batch_index) / "rows.parquet",
            "order_items",
            [line],
        )
        job = LiveTopProducts(spark, shop.save(), output)
        job.start(str(tmp_path)).awaitTermination()
        assert [row.importe_total for row in job.read().collect()] == [5]


@pytest.mark.parametrize("first_id, n_scans", [(0, 1), (10**15, 2), (-(10**6), 2)])
def test_range_filter_rescans_only_when_first_scan_misses_id_gaps(
    spark, first_id, n_scans
):
    orders_df = spark.range(first_id, first_id + 100_000)
    recent_df = orders_df.filter(
        (orders_df.id == first_id) | (orders_df.id >= first_id + 90_000)
    )
    range_filter, query_plans = capture_query_plans(
        spark, lambda: build_range_filter(recent_df, "id")
    )
    assert (
        orders_df.filter(range_filter).count()
        == recent_df.filter(range_filter).count()
        == 10_001
    )
    assert len(query_plans) == n_scans


@pytest.mark.parametrize(
    "ids", [[], [None], [7, 7], [None, -(2**63), -1, 0, 2**53, 2**53 + 1, 2**63 - 1]]
)
def test_range_filter_matches_all_non_null_ids(spark, ids):
    ids_df = create_literal_df(spark, [[key] for key in ids], build_schema(id=ID))
    filtered_df = ids_df.filter(build_range_filter(ids_df, "id", max_ranges=2))
    assert [row.id for row in filtered_df.collect()] == [
        key for key in ids if key is not None
    ]
