"""Test the operational guarantees of batch jobs: idempotent reruns, failure recovery and out-of-order delivery."""

import re
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from tests.comparison import assert_matches_sql, assert_same_rows, physical_plan
from tests.shop import list_data_files, day
from tillbook import plans
from tillbook.catalog import equivalent_sql
from tillbook.operators.sales import Sales
from tillbook.plans.corrections import CorrectedLines
from tillbook.plans.incremental import MonthlyKpiTable
from tillbook.plans.layout import write_bucketed_tables
from tillbook.plans.price_history import PriceHistory
from tillbook.plans.releases import Releases
from tillbook.sources.partitioned import IdBuckets, PartitionedTable
from tillbook.sources.tables import read_table
from tillbook.sources.targets import FolderTarget, TargetError

SMALL_BUCKETS = IdBuckets(first_width=4, growth=1.5)


def test_publish_recovery_can_be_rerun_in_same_directory(spark, awkward_data, output):
    for _ in range(2):
        result_df = plans.publish_results_after_stop(spark, awkward_data, output)
    assert_matches_sql(
        result_df, equivalent_sql("publish_results_after_stop"), awkward_data
    )


def test_lines_are_not_bucketed_when_order_id_is_skewed(spark, configure, shop):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for _ in range(200):
        shop.sale(1)
    shop.basket(range(100))
    with pytest.warns(UserWarning, match="order_items is stored without buckets"):
        sales = Sales.read(
            spark, write_bucketed_tables(spark, shop.save(), "unevenly", n_buckets=16)
        )
    assert physical_plan(sales.with_orders()).count("Bucketed: true") == 1
    assert sales.with_orders().count() == 300


def test_sales_table_is_fully_overwritten_and_supports_partition_pruning(
    spark, shop, awkward_data, output
):
    plans.sales_enriched(spark, awkward_data, output)
    shop.sale(1, day(0))
    shop.sale(2, None)
    sales_df = plans.sales_enriched(spark, shop.save(), output)
    assert_same_rows(
        sales_df.select("mes", "importe_total").collect(),
        [("2024-01", 1.0), (None, 2.0)],
    )
    assert "PartitionFilters: [isnull(mes" in physical_plan(
        sales_df.filter("mes IS NULL")
    )


def test_release_publish_is_atomic_and_resumable(spark, output):
    def get_published_counts():
        return [
            Releases(spark, output).current().read(spark, name).count() for name in "ab"
        ]

    releases = Releases(spark, output)
    with pytest.raises(TargetError, match="No release"):
        releases.current()
    releases.publish(9, {"a": spark.range(9), "b": spark.range(9)})
    failing_df = spark.range(1).select(
        raise_error("on purpose").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="on purpose"):
        releases.publish(10, {"a": spark.range(10), "b": failing_df})
    assert get_published_counts() == [9, 9]

    completed_files = list_data_files(f"{output}/release=10/a")
    assert releases.publish(10, {"a": spark.range(10), "b": spark.range(10)}) == ["b"]
    assert get_published_counts() == [10, 10]
    assert list_data_files(f"{output}/release=10/a") == completed_files


def test_read_fails_without_success_marker(spark, output):
    spark.range(3).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(f"{output}/cut")
    with pytest.raises(TargetError, match="cut"):
        FolderTarget(output).read(spark, "cut")


def test_refresh_rewrites_only_changed_months_and_recovers_from_interruption(
    spark, shop, output, monkeypatch
):
    cut_off = datetime(2024, 3, 31, 2, 30)
    for sale_date in (day(0), day(31), day(62), None):
        shop.sale(10, sale_date)
    shop.line(order=2, price=5, at=cut_off)
    shop.line(shop.order(None, customer=2, at=cut_off), price=7)
    shop.line(order=3, product=99, at=cut_off)
    sales = Sales.read(spark, shop.save())
    kpis = MonthlyKpiTable(spark, output)
    kpis.refresh(sales, cut_off)
    initial_files = list_data_files(output)

    with monkeypatch.context() as patch:
        patch.setattr(kpis, "_advance_cut_off", lambda until: None)
        kpis.refresh(sales)
    assert kpis.cut_off() == cut_off
    kpis.refresh(sales)
    assert kpis.cut_off() > cut_off
    stored = (
        kpis.table.read()
        .select("mes", "clientes_unicos", "total_mensual", "refreshed")
        .collect()
    )
    unchanged = [("2024-01", 1, 10.0, False), ("2024-03", 1, 10.0, False)]
    assert_same_rows(
        stored, [*unchanged, ("2024-02", 1, 15.0, True), (None, 2, 17.0, True)]
    )
    assert all(
        list_data_files(f"{output}/monthly_kpis/mes={month}") <= initial_files
        for month, *_ in unchanged
    )

    refreshed_files = list_data_files(output)
    kpis.refresh(sales)
    assert list_data_files(output) == refreshed_files


def test_refresh_pushes_down_range_filters_for_changed_months(
    spark, configure, shop, output, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    for offset in range(90):
        received_at = datetime(2024, 1, 1) + timedelta(days=offset)
        shop.sale(
            offset,
            {3: None, 4: day(400), 80: None, 81: day(400)}.get(offset, day(offset)),
            at=received_at,
        )
    shop.line(order=90, price=1000, at=datetime(2024, 1, 5))
    data_dir = shop.save()
    kpis = MonthlyKpiTable(spark, output)
    written = []
    kpis.refresh(Sales.read(spark, data_dir), datetime(2024, 3, 15))

    write = PartitionedTable.replace_partitions
    monkeypatch.setattr(
        PartitionedTable,
        "replace_partitions",
        lambda *args: (written.append(args[1]), write(*args)),
    )
    kpis.refresh(Sales.read(spark, data_dir))
    assert_matches_sql(
        kpis.table.read().drop("refreshed"),
        equivalent_sql("monthly_kpis_by_product"),
        data_dir,
    )
    pushed_filters = dict(
        re.findall(r"/(\w+)\.parquet\].*PushedFilters: (.*)", physical_plan(written[0]))
    )
    assert "GreaterThanOrEqual(order_date,2024-03-01)" in pushed_filters["shop_orders"]
    for table in ("order_items", "shop_orders"):
        id_bounds = [
            int(bound)
            for bound in re.findall(r"Equal\(order_id,(\d+)", pushed_filters[table])
        ]
        assert (min(id_bounds), max(id_bounds)) == (61, 90)


@pytest.mark.parametrize("n_lines", [30, 3000])
def test_single_correction_writes_one_row_regardless_of_table_size(
    spark, shop, output, n_lines
):
    for _ in range(n_lines):
        shop.line(order=1)
    shop.correction(7, "delete", datetime(2024, 2, 1))
    data_dir = shop.save()
    lines = CorrectedLines(spark, output)
    lines.load(read_table(spark, data_dir, "order_items"))
    initial_files = list_data_files(output)
    lines.merge(read_table(spark, data_dir, "item_corrections"), "first")
    assert initial_files < list_data_files(output)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(output) - initial_files
        )
        == 1
    )
    assert lines.read().count() == n_lines - 1


def test_bucket_is_compacted_when_pending_changes_reach_ten_percent(
    spark, shop, output
):
    for _ in range(18):
        shop.correction(shop.line(order=1), "upsert", datetime(2024, 2, 1), order=2)
    data_dir = shop.save()
    lines = CorrectedLines(spark, output)
    row_counts = []
    lines.load(read_table(spark, data_dir, "order_items"))
    for batch_id in (1, 2, 3):
        lines.merge(
            read_table(spark, data_dir, "item_corrections").filter(
                f"correction_id = {batch_id}"
            ),
            str(batch_id),
        )
        row_counts.append(lines.table.read().count())
    assert row_counts == [19, 18, 19]
    assert_same_rows(
        lines.read().groupBy("order_id").count().collect(), [(1, 15), (2, 3)]
    )


@pytest.mark.parametrize("too_large_to_broadcast", [False, True])
def test_correction_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_data, output, monkeypatch, too_large_to_broadcast
):
    if too_large_to_broadcast:
        monkeypatch.setattr("tillbook.plans.corrections.MAX_BROADCAST_BYTES", 0)
    corrections_df = read_table(spark, awkward_data, "item_corrections")
    lines = CorrectedLines(spark, output, SMALL_BUCKETS)
    lines.load(read_table(spark, awkward_data, "order_items"))
    for batch_id in (2, 0, 1, 2):
        lines.merge(
            corrections_df.filter(col("correction_id") % 3 == batch_id),
            f"delivery-{batch_id}",
        )
    assert_matches_sql(
        lines.read(), equivalent_sql("merge_item_corrections"), awkward_data
    )
    invalid_df = corrections_df.filter("change_type IS NULL OR change_type = 'UPSERT'")
    assert_same_rows(
        lines.set_aside.read().drop("delivery").collect(), invalid_df.collect()
    )


def test_stale_upsert_does_not_restore_deleted_line(spark, shop):
    deleted_id = shop.sale(1)
    retained_id = shop.sale(2)
    for _ in range(2):
        shop.correction(deleted_id, "delete", datetime(2024, 2, 2))
    for _ in range(3):
        shop.correction(
            deleted_id,
            "upsert",
            datetime(2024, 2, 1),
            order=1,
            product=1,
            quantity=5,
            price=1,
        )
    lines_df = plans.merge_item_corrections(spark, shop.save()).select(
        "order_item_id", "unit_price", "correction_id"
    )
    assert_same_rows(lines_df.collect(), [(retained_id, Decimal(2), None)])


def test_price_history_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_data, output
):
    changes_df = read_table(spark, awkward_data, "price_changes")
    history = PriceHistory(spark, output, SMALL_BUCKETS)
    for batch_id in (1, 2, 0, 1):
        history.merge(changes_df.filter(col("change_id") % 3 == batch_id))
    assert_matches_sql(
        history.read(), equivalent_sql("product_price_history"), awkward_data
    )


def test_correction_can_make_later_unchanged_day_an_outlier(spark, shop):
    line_ids = [
        shop.sale(price, day(offset)) for offset, price in enumerate([10, 900, 11, 50])
    ]
    shop.correction(line_ids[1], "delete", datetime(2024, 2, 1))
    changes = plans.outliers_restatement(spark, shop.save()).drop("store_id").collect()
    assert_same_rows(
        changes,
        [
            (day(1), "left", 900, False, None, None),
            (day(3), "changed", 50, False, 50, True),
        ],
    )


def test_moving_line_to_another_customer_restates_only_customer_count(spark, shop):
    shop.sale(10, customer=1)
    moved_id = shop.sale(5, customer=2)
    shop.sale(7, product=2)
    shop.correction(
        moved_id,
        "upsert",
        datetime(2024, 2, 1),
        order=1,
        product=1,
        quantity=1,
        price=5,
    )
    changes = plans.monthly_kpis_restatement(spark, shop.save()).collect()
    assert_same_rows(changes, [("2024-01", 1, "changed", 2, 2, 15, 1, 2, 15)])
