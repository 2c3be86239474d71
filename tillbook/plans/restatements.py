"""Preview how line corrections will change the three published reports, so consumers can be notified in advance.

Each line is flagged as belonging to the ``old`` version, the ``new`` version or both, so the expensive joins
and first aggregation run only once for both versions. A row's ``change`` is ``entered`` if it exists only in
the new version, ``left`` if it exists only in the old version, and ``changed`` otherwise.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillbook.functions.dates import month_label, month_start
from tillbook.functions.money import MONEY, line_amount
from tillbook.operators.copies import JoinSpec, join_lines
from tillbook.operators.moments import WindowFrame
from tillbook.operators.ranking import decimal_desc_order, get_top_k_per_group
from tillbook.operators.sales import Sales
from tillbook.plans.corrections import get_latest_corrections
from tillbook.reports.outliers import HISTORY_DAYS, flag_outlier_days
from tillbook.sizing import with_task_sizing
from tillbook.sources.tables import LINE_FIELDS, read_table
from tillbook.sources.workspace import materialize

VERSIONS = ("old", "new")


@with_task_sizing("item_corrections")
def top_products_restatement(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the daily top-``k`` entries that are added, removed or changed by the corrections."""
    sales = Sales.read(spark, data_dir)
    keys = ["order_date", "product_id"]
    totals = sales.in_catalogue(
        _aggregate_by_version(
            _read_old_and_new_lines(spark, data_dir, sales.order_link), keys
        )
    )
    top_products = get_top_k_per_group(
        totals, ["order_date", "version"], decimal_desc_order("total"), k
    )
    return _diff_versions(top_products, keys, ["ranking", "total"])


@with_task_sizing("item_corrections")
def monthly_kpis_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product-months whose customer count, line count or revenue is changed by the corrections."""
    sales = Sales.read(spark, data_dir)
    keys = ["mes", "product_id"]
    lines = _read_old_and_new_lines(spark, data_dir, sales.order_link).withColumn(
        "mes", month_start()
    )
    customer_totals = _aggregate_by_version(lines, [*keys, "customer_id"])
    kpis = customer_totals.groupBy(*keys, "version").agg(
        count("customer_id").alias("customers"),
        F.sum("lines").alias("lines"),
        F.sum("total").alias("total"),
    )
    changes = _diff_versions(kpis, keys, ["customers", "lines", "total"])
    return sales.in_catalogue(changes).withColumn("mes", month_label("mes"))


@with_task_sizing("item_corrections")
def outliers_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store-days whose revenue or outlier flag is changed by the corrections.

    A day's flag can change even if that day has no corrections, because its trailing window has changed.
    """
    sales = Sales.read(spark, data_dir)
    keys = ["store_id", "order_date"]
    lines = _read_old_and_new_lines(
        spark, data_dir, sales.order_link, sales.product_link
    )
    daily_sales = _aggregate_by_version(lines, keys).withColumn(
        "ventas_dia", col("total")
    )
    history = WindowFrame(
        Window.partitionBy("version", "store_id").orderBy("order_date").rowsBetween,
        -HISTORY_DAYS,
        -1,
    )
    return _diff_versions(
        flag_outlier_days(daily_sales, history), keys, ["total", "is_high"]
    )


def _read_old_and_new_lines(
    spark: SparkSession, data_dir: str, *joins: JoinSpec
) -> DataFrame:
    """Read the original and upserted lines, add ``amount`` and the ``old``/``new`` flags, and apply ``joins``."""
    corrections = materialize(
        get_latest_corrections(read_table(spark, data_dir, "item_corrections"))
    )

    def tag_lines(lines: DataFrame, old: bool) -> DataFrame:
        return lines.select(
            "order_item_id",
            *LINE_FIELDS,
            line_amount().alias("amount"),
            lit(old).alias("old"),
        )

    originals = read_table(spark, data_dir, "order_items")
    upserts = corrections.filter(~col("deleted"))
    correction_join = JoinSpec(
        corrections.select("order_item_id", "correction_id"), "order_item_id", "left"
    )
    joined = join_lines(
        tag_lines(originals, old=True).union(tag_lines(upserts, old=False)),
        correction_join,
        *joins,
    )
    return joined.withColumn("new", ~col("old") | col("correction_id").isNull())


def _aggregate_by_version(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the line count and total per group and ``version``, omitting versions with no lines."""

    def build_metrics(version: str) -> Column:
        total = F.sum(when(col(version), col("amount"))).cast(MONEY)
        return struct(
            lit(version).alias("version"),
            count_if(version).alias("lines"),
            total.alias("total"),
        )

    groups = lines.groupBy(*keys).agg(
        array(*map(build_metrics, VERSIONS)).alias("versions")
    )
    return groups.select(*keys, inline("versions")).filter(col("lines") > 0)


def _diff_versions(
    versions: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys that differ between versions, with ``change``, ``old_<column>`` and ``new_<column>``."""
    pivot_exprs = {
        f"{version}_{column}": F.max(when(col("version") == version, col(column)))
        for version in VERSIONS
        for column in columns
    }
    version_flags = [
        bool_or(col("version") == version).alias(version) for version in VERSIONS
    ]
    pivoted = versions.groupBy(*keys).agg(
        *version_flags, *[value.alias(name) for name, value in pivot_exprs.items()]
    )
    is_same = reduce(
        operator.and_,
        [col(f"old_{column}").eqNullSafe(col(f"new_{column}")) for column in columns],
    )
    change = (
        when(~col("old"), "entered").when(~col("new"), "left").when(~is_same, "changed")
    )
    return pivoted.select(*keys, change.alias("change"), *pivot_exprs).filter(
        col("change").isNotNull()
    )
