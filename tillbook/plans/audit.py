"""Audits that use only the published results: table summaries, cross-table reconciliation and diffs between runs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit, substring, when

from tillbook.functions.money import zero_if_null
from tillbook.operators.joins import union_all
from tillbook.operators.sales import Sales
from tillbook.plans.analytics import (
    MONTHLY_KPIS,
    OUTLIERS,
    TOP_PRODUCTS,
    publish_results,
    read_results,
    stack_results,
)
from tillbook.sources.targets import FolderTarget, Target
from tillbook.sources.workspace import create_scratch_folder

# Totals are published as doubles, so allow this much rounding error relative to the sum of their absolute values.
SUMMATION_TOLERANCE = 1e-12


def summarise_results(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per result table, even if empty, with its row count, null counts, date range and grand total."""
    period, total = col("period"), col("total")
    metrics = [
        count("*").alias("n_rows"),
        count_if(period.isNull()).alias("null_periods"),
        count_if(total.isNull()).alias("null_totals"),
        F.min(period).alias("first_period"),
        F.max(period).alias("last_period"),
        F.sum(total).alias("total"),
    ]
    return union_all(
        stack_results({name: df}).agg(lit(name).alias("result_table"), *metrics)
        for name, df in tables.items()
    )


def audit_results(
    spark: SparkSession, target: Target, preview_rows: int = 5
) -> DataFrame:
    """Print an untruncated preview of each published table and return the :func:`summarise_results` summary."""
    tables = read_results(spark, target)
    for name, df in tables.items():
        print(name)
        df.show(preview_rows, truncate=False)
    return summarise_results(tables)


def reconcile_results(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile the published tables by month to detect inconsistencies, such as tables from different runs.

    Monthly KPI revenue must match daily store revenue, and the ranking must cover as many dates as the store table.
    """

    def when_table(name: str, value: Column) -> Column:
        return when(col("result_table") == name, value)

    monthly_df = (
        stack_results(tables)
        .groupBy("result_table", "period")
        .agg(F.sum("total").alias("total"), F.sum(F.abs("total")).alias("gross"))
        .groupBy(_month())
        .agg(
            zero_if_null(F.sum(when_table(MONTHLY_KPIS, col("total")))).alias(
                "kpi_revenue"
            ),
            zero_if_null(F.sum(when_table(OUTLIERS, col("total")))).alias(
                "store_revenue"
            ),
            count(when_table(TOP_PRODUCTS, lit(1))).alias("ranked_days"),
            count(when_table(OUTLIERS, lit(1))).alias("store_days"),
            zero_if_null(F.sum("gross")).alias("gross"),
        )
    )
    same_revenue = (
        F.abs(col("kpi_revenue") - col("store_revenue"))
        <= col("gross") * SUMMATION_TOLERANCE
    )
    return monthly_df.withColumn(
        "agrees", same_revenue & (col("ranked_days") == col("store_days"))
    ).drop("gross")


def compare_results(
    old_tables: Mapping[str, DataFrame], new_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare two runs by table and month: count added rows, removed rows and changed totals, and sum each run."""
    is_new, total = col("is_new"), col("total")
    runs = {False: old_tables, True: new_tables}
    runs_df = union_all(
        stack_results(tables).withColumn("is_new", lit(is_new_run))
        for is_new_run, tables in runs.items()
    )
    diff_df = runs_df.groupBy("result_table", "period", "entity_id").agg(
        bool_and(is_new).alias("added"),
        bool_and(~is_new).alias("removed"),
        F.max(when(~is_new, total)).alias("old_total"),
        F.max(when(is_new, total)).alias("new_total"),
    )
    is_revised = (
        ~col("added") & ~col("removed") & ~col("old_total").eqNullSafe(col("new_total"))
    )
    return diff_df.groupBy("result_table", _month()).agg(
        count_if("added").alias("n_added"),
        count_if("removed").alias("n_removed"),
        count_if(is_revised).alias("n_revised"),
        *[zero_if_null(F.sum(name)).alias(name) for name in ("old_total", "new_total")],
    )


def _month() -> Column:
    return substring("period", 1, len("yyyy-MM")).alias("month")


def result_tables_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the result tables to a folder, then read them back and audit them."""
    return audit_results(spark, _open_published_target(spark, data_dir, output))


def result_tables_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the result tables to a folder, then reconcile them with each other by month."""
    return reconcile_results(
        read_results(spark, _open_published_target(spark, data_dir, output))
    )


def _open_published_target(
    spark: SparkSession, data_dir: str, output: str | None
) -> Target:
    target = FolderTarget(output or create_scratch_folder(spark, "audit"))
    publish_results(Sales.read(spark, data_dir), target)
    return target
