"""Incrementally refresh the monthly product KPI table, recomputing only months with new or late-arriving rows."""

import operator
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    datediff,
    last_day,
    lit,
    unix_date,
)

from tillbook.business import LATEST_MONTH_START
from tillbook.functions.dates import (
    timestamp_ntz_literal,
    month_start,
    received_before,
    received_date,
)
from tillbook.operators.sales import Sales
from tillbook.reports.kpis import compute_product_month_kpis
from tillbook.sizing import with_task_sizing
from tillbook.sources import files
from tillbook.sources.partitioned import PartitionedTable, collect_distinct_values
from tillbook.sources.tables import (
    COUNT,
    BOOLEAN,
    FLOAT,
    ID,
    TIMESTAMP,
    TEXT,
    build_schema,
)
from tillbook.sources.workspace import materialize, release, create_scratch_folder

MONTHLY_KPI_SCHEMA = build_schema(
    mes=TEXT,
    product_id=ID,
    clientes_unicos=COUNT,
    num_pedidos=COUNT,
    ticket_medio=FLOAT,
    total_mensual=FLOAT,
    refreshed=BOOLEAN,
)
LINE_COLUMNS = ["order_date", "product_id", "customer_id", "amount"]

# Orders dated more than this many days from their arrival are out of window. Changing this requires a full reload.
ARRIVAL_WINDOW_DAYS = 90


class MonthlyKpiTable:
    """A KPI table partitioned by month, with a log of the cut-offs (high watermarks) processed so far.

    Distinct customer counts are not additive, so any month with new data is fully recomputed.
    ``refreshed`` is false for months that have not been rewritten since the initial load.

    A month's orders are filtered by date and its lines by those orders' id ranges, so a refresh scans only the
    relevant part of the raw tables. Ids of out-of-window (undated or misdated) orders are scattered across these
    tables, so their lines are saved to ``stray_lines`` on arrival and never re-read from the source.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.table = PartitionedTable(
            spark, f"{folder}/monthly_kpis", MONTHLY_KPI_SCHEMA, ["mes"]
        )
        self.cut_off_log = f"{folder}/cut_offs"
        self.stray_lines = f"{folder}/stray_lines"

    def cut_off(self) -> datetime | None:
        """Return the exclusive high watermark on ``received_at``, or None before the initial load."""
        if not files.exists(self.spark, self.cut_off_log):
            return None
        return (
            self.spark.read.schema(build_schema(until=TIMESTAMP))
            .parquet(self.cut_off_log)
            .agg(F.max("until"))
            .first()[0]
        )

    def refresh(self, sales: Sales, until: datetime | None = None) -> None:
        """Process rows received before ``until``, or all available rows by default.

        The cut-off is committed last, so a failed run leaves it unchanged and the next run rewrites the same months.
        """
        since = self.cut_off()
        until = until or _get_next_cutoff(sales)
        if until is None or (since is not None and until <= since):
            return
        snapshot = sales.where_items(received_before(until)).where_orders(
            received_before(until)
        )
        if since is None:
            lines_df = _flag_out_of_window_orders(snapshot).with_orders()
            self._keep_strays(lines_df, "start")
        else:
            new_df = materialize(
                _get_incremental_lines(
                    _flag_out_of_window_orders(snapshot), since
                ).select(*LINE_COLUMNS, "is_stray")
            )
            self._keep_strays(new_df, f"{since:%Y%m%dT%H%M%S%f}")
            lines_df = self._lines_of(
                snapshot,
                collect_distinct_values(
                    snapshot.in_catalogue(new_df), unix_date(month_start())
                ),
            )
            release(new_df)
        kpis_df = snapshot.in_catalogue(compute_product_month_kpis(lines_df))
        self.table.replace_partitions(
            kpis_df.withColumn("refreshed", lit(since is not None))
        )
        self._advance_cut_off(until)

    def _keep_strays(self, lines_df: DataFrame, since: str) -> None:
        """Save out-of-window lines. A retry starts from the same cut-off, so it overwrites its earlier output."""
        out_of_window_df = (
            lines_df.filter("is_stray")
            .select(LINE_COLUMNS)
            .hint("rebalance", "order_date")
        )
        out_of_window_df.write.parquet(
            f"{self.stray_lines}/since-{since}", mode="overwrite"
        )

    def _lines_of(self, sales: Sales, months: list[int | None]) -> DataFrame:
        """Return all lines in the given months, each identified by its start date in days since the Unix epoch."""
        in_window_sales = sales.where_orders(
            _is_in_months(months) & ~_is_outside_arrival_window()
        )
        lines_df = (
            in_window_sales.around(in_window_sales.orders)
            .with_orders()
            .select(LINE_COLUMNS)
        )
        return lines_df.union(
            self.spark.read.schema(lines_df.schema)
            .parquet(f"{self.stray_lines}/*")
            .filter(_is_in_months(months))
        )

    def _advance_cut_off(self, until: datetime) -> None:
        cut_off_df = self.spark.range(1, numPartitions=1).select(
            timestamp_ntz_literal(until).alias("until")
        )
        cut_off_df.write.parquet(self.cut_off_log, mode="append")


def _get_next_cutoff(sales: Sales) -> datetime | None:
    received_at_df = sales.items.select("received_at").union(
        sales.orders.select("received_at")
    )
    max_received_at = received_at_df.agg(F.max("received_at")).first()[0]
    return max_received_at and max_received_at + timedelta(microseconds=1)


def _is_outside_arrival_window() -> Column:
    return coalesce(
        F.abs(datediff(received_date(), "order_date")) > ARRIVAL_WINDOW_DAYS, lit(True)
    )


def _is_in_months(months: list[int | None]) -> Column:
    """Build a month filter from plain date comparisons to allow predicate pushdown."""
    order_date = col("order_date")
    starts = [date_from_unix_date(lit(month)) for month in months if month is not None]
    is_undated = order_date.isNull() if None in months else lit(False)
    return reduce(
        operator.or_,
        [order_date.between(start, last_day(start)) for start in starts],
        is_undated,
    )


def _flag_out_of_window_orders(sales: Sales) -> Sales:
    return replace(
        sales, orders=sales.orders.withColumn("is_stray", _is_outside_arrival_window())
    )


def _get_incremental_lines(sales: Sales, since: datetime) -> DataFrame:
    """Return lines received at or after ``since``, plus earlier lines whose order has arrived since then."""
    is_old = received_before(since)
    new_sales = sales.where_items(~is_old)
    early_sales = sales.where_items(is_old).where_orders(~is_old)
    return (
        new_sales.around(new_sales.items)
        .with_orders()
        .union(early_sales.around(early_sales.orders).with_orders())
    )


@with_task_sizing()
def monthly_kpis_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_cut_off: datetime = LATEST_MONTH_START,
) -> DataFrame:
    """Load the KPI table up to ``first_cut_off``, refresh it with all rows received since, and read it back."""
    kpi_table = MonthlyKpiTable(spark, output or create_scratch_folder(spark, "kpis"))
    sales = Sales.read(spark, data_dir)
    kpi_table.refresh(sales, first_cut_off)
    kpi_table.refresh(sales)
    return kpi_table.table.read()
