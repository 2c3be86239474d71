"""Tests for streaming jobs: out-of-order deliveries, crash recovery and updates to previously emitted results."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tests.shop import DEFAULT_RECEIVED_AT, list_data_files, day, write_rows
from tillbook.catalog import equivalent_sql
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.tables import INT, TEXT, build_schema
from tillbook.sources.targets import TargetError
from tillbook.streaming.corrections import LiveCorrections
from tillbook.streaming.dedup import LineDeduplication
from tillbook.streaming.landing import OrderFileIntake
from tillbook.streaming.live_reports import (
    LiveCategoryKpis,
    LiveOutlierAlerts,
    LiveTopProducts,
)
from tillbook.streaming.log import BatchLog
from tillbook.streaming.matching import OrderLineMatching


class LandingZone:
    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.n_deliveries = 0

    def deliver(self, job, **rows_by_table) -> None:
        """Write rows to the landing zone and run the job until it has processed all available data."""
        self.n_deliveries += 1
        for table_name, rows in rows_by_table.items():
            write_rows(
                self.folder / table_name / str(self.n_deliveries) / "rows.parquet",
                table_name,
                rows,
            )
        job.start(str(self.folder)).awaitTermination()


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path / "landing")


def test_return_restores_displaced_product_to_top_k(spark, shop, landing, output):
    shop.sale(5, product=1)
    shop.sale(9, product=2)
    shop.sale(9, product=2, quantity=-1)
    job = LiveTopProducts(spark, shop.save(), output, k=1)
    for line, top_product_id in zip(shop.rows["order_items"], [1, 2, 1]):
        landing.deliver(job, order_items=[line])
        assert [row.product_id for row in job.read().collect()] == [top_product_id]


def test_late_line_for_earlier_day_retracts_alert(spark, shop, landing, output):
    for day_offset, price in [(-2, 10), (-1, 11), (0, 50), (-2, 80)]:
        shop.sale(price, day(day_offset))
    *on_time_lines, late_line = shop.rows["order_items"]
    job = LiveOutlierAlerts(spark, shop.save(), output)
    landing.deliver(job, order_items=on_time_lines)
    assert [row.order_date for row in job.read().collect()] == [day(0)]
    landing.deliver(job, order_items=[late_line])
    assert job.read().collect() == []


def test_line_is_buffered_until_late_order_header_arrives(spark, shop, landing, output):
    shop.line(
        shop.order(store=7), at=DEFAULT_RECEIVED_AT - timedelta(hours=24), copies=2
    )
    job = OrderLineMatching(spark, output)
    landing.deliver(job, order_items=shop.rows["order_items"])
    assert (job.matched().count(), job.unmatched().count()) == (0, 2)
    landing.deliver(job, shop_orders=shop.rows["shop_orders"])
    assert [row.store_id for row in job.matched().collect()] == [7, 7]
    assert job.unmatched().count() == 0


def test_late_file_with_old_modification_time_is_processed(
    spark, shop, landing, output
):
    shop.sale(1)
    shop.sale(2)
    on_time_line, late_line = shop.rows["order_items"]
    job = LineDeduplication(spark, output)
    landing.deliver(job, order_items=[on_time_line])
    path = landing.folder / "order_items" / "held-up" / "rows.parquet"
    write_rows(path, "order_items", [late_line])
    backdated_mtime = path.stat().st_mtime - timedelta(days=60).total_seconds()
    os.utime(path, (backdated_mtime, backdated_mtime))
    landing.deliver(job)
    assert job.read().count() == 2


def test_batch_log_reuses_slots_and_recovers_from_crash_without_data_loss(
    spark, output, monkeypatch
):
    monkeypatch.setattr(BatchLog, "n_slots", 2)
    log = BatchLog(spark, output, build_schema(month=TEXT, n=INT), ["month"])

    def add_batch(batch_id):
        log.add(
            spark.sql(
                f"SELECT explode(array('2024-01', NULL)) AS month, {batch_id} AS n"
            ),
            batch_id,
        )

    def crash_during_overwrite(*_):
        for path in list_data_files(f"{output}/month=2024-01/slot=1"):
            path.unlink()
        raise KeyboardInterrupt

    for batch_id in (0, 1, 1, 2, 2):
        add_batch(batch_id)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "_writer", crash_during_overwrite)
        add_batch(3)
    assert sorted(row.n for row in log.before(3, ["2024-01"]).collect()) == [0, 1, 2]
    add_batch(3)
    assert_same_rows(log.added_by(3).collect(), [("2024-01", 3, 3), (None, 3, 3)])
    assert_same_rows(
        log.read().collect(),
        [(month, n, n) for month in ("2024-01", None) for n in range(4)],
    )
    assert len({path.parent for path in list_data_files(output)}) == 4


def test_backfill_rerun_fails_if_source_tables_changed(spark, shop, output):
    shop.sale(1)
    for _ in range(2):
        assert (
            LineDeduplication(spark, output)
            .backfill(shop.save(), n_deliveries=1)
            .count()
            == 1
        )
    shop.sale(2)
    with pytest.raises(TargetError, match="order_items has changed"):
        LineDeduplication(spark, output).backfill(shop.save(), n_deliveries=1)


@pytest.mark.parametrize(
    "job_class, total",
    [(LiveTopProducts, "importe_total"), (LiveCategoryKpis, "total_mensual")],
)
def test_line_is_counted_after_its_order_and_product_arrive(
    spark, shop, landing, output, job_class, total
):
    def run_and_sum_revenue(**rows_by_table):
        job = job_class(spark, shop.save(), output)
        landing.deliver(job, **rows_by_table)
        return sum(row[total] for row in job.read().collect())

    shop.sale(1)
    shop.line(order=2, price=20)
    shop.line(order=1, product=2, price=300)
    assert run_and_sum_revenue(order_items=shop.rows["order_items"]) == 1
    shop.order(key=2)
    assert run_and_sum_revenue() == 21
    shop.product(2)
    shop.line(order=1, price=4000)
    assert run_and_sum_revenue(order_items=shop.rows["order_items"][-1:]) == 4321
    assert run_and_sum_revenue() == 4321


def test_alert_is_raised_after_late_order_arrives(spark, shop, landing, output):
    for day_offset, price in enumerate([10, 11]):
        shop.sale(price, day(day_offset))
    shop.line(order=3, price=500)
    job = LiveOutlierAlerts(spark, shop.save(), output)
    landing.deliver(job, order_items=shop.rows["order_items"])
    assert job.read().isEmpty()
    shop.order(day(2))
    landing.deliver(LiveOutlierAlerts(spark, shop.save(), output))
    assert_same_rows(
        job.read().select("order_date", "ventas_dia").collect(), [(day(2), 500.0)]
    )


def test_unmatched_line_stays_buffered_across_batches_for_other_orders(
    spark, shop, landing, output
):
    shop.line(order=900, price=20)
    for _ in range(2):
        shop.sale(1)
    for file_index, row in enumerate(shop.rows["order_items"]):
        write_rows(
            landing.folder / "order_items" / f"early-{file_index}" / "rows.parquet",
            "order_items",
            [row],
        )
    job = LiveOutlierAlerts(spark, shop.save(), output)
    job.start(str(landing.folder), max_files_per_batch=1).awaitTermination()
    assert [row.order_id for row in job.waiting[0].read().collect()] == [900]
