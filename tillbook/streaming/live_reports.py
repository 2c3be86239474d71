"""Streaming versions of the three main reports. Late-arriving lines and returns update results for past days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from tillbook.functions.dates import month_label, month_start
from tillbook.functions.money import MONEY
from tillbook.operators.bitmaps import BITMAP_COLUMNS, count_ids, id_bitmaps
from tillbook.operators.changes import upsert
from tillbook.operators.joins import union_all
from tillbook.reports.kpis import LINE_MEASURES, kpi_columns, line_measures
from tillbook.reports.outliers import (
    flag_outlier_days,
    format_outlier_report,
    aggregate_store_days,
)
from tillbook.reports.products import (
    get_best_sellers,
    aggregate_product_days,
    with_float_total,
)
from tillbook.sources.partitioned import collect_distinct_values, isin_null_safe
from tillbook.sources.tables import COUNT, DATE, FLOAT, ID, INT, TEXT, build_schema
from tillbook.streaming.job import SalesStreamingJob


class LiveTopProducts(SalesStreamingJob):
    """Maintains the daily top ``k`` products in ``top_products``.

    A return can lower a product's rank and move another back into the top ``k``. Each batch therefore logs
    its sales totals for every product to ``product_days`` and recomputes the ranking for the affected days.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: str | None = None, k: int = 10
    ) -> None:
        super().__init__(spark, data_dir, folder)
        self.k = k
        keys = {"month": TEXT, "order_date": DATE, "product_id": ID}
        self.sold = self._log(
            "product_days", build_schema(**keys, quantity=COUNT, amount=MONEY), "month"
        )
        ranking_schema = build_schema(
            **keys, product_name=TEXT, unidades=COUNT, importe_total=MONEY, ranking=INT
        )
        self.ranking = self._table("top_products", ranking_schema, "month")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        sales = self.sales_of(batch_df, batch_id, order_columns=["order_date"])
        totals_df = aggregate_product_days(sales.with_orders()).withColumnsRenamed(
            {"unidades": "quantity", "importe_total": "amount"}
        )
        self.sold.add(
            sales.in_catalogue(totals_df).withColumn("month", month_label()), batch_id
        )

        epoch_day = unix_date("order_date")
        affected_days = (
            self.sold.added_by(batch_id)
            .select("month", epoch_day.alias("day"))
            .distinct()
            .collect()
        )
        months = list({row.month for row in affected_days})
        is_affected = isin_null_safe(
            epoch_day, [row.day for row in affected_days]
        ).eqNullSafe(True)
        top_k_df = get_best_sellers(
            aggregate_product_days(self.sold.read(months).filter(is_affected)),
            sales.products,
            self.k,
        )
        top_k_df = top_k_df.withColumn("month", month_label())
        self.ranking.rewrite(
            months,
            lambda existing_df: existing_df.filter(~is_affected).unionByName(top_k_df),
        )

    def read(self) -> DataFrame:
        """Return the current top ``k`` products for each day."""
        return with_float_total(self.ranking.read().drop("month"))


class LiveCategoryKpis(SalesStreamingJob):
    """Maintains monthly category KPIs in ``category_kpis``, with exact distinct customer counts.

    Each batch logs its partial sums and a customer ID bitmap to ``buyers``. Affected KPI rows are
    recomputed from that log, so no single row or task has to hold a full set of customers.
    """

    keys = ("mes", "category")

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: str | None = None
    ) -> None:
        super().__init__(spark, data_dir, folder)
        keys = dict.fromkeys(self.keys, TEXT)
        self.buyers = self._log(
            "buyers", build_schema(**keys, **BITMAP_COLUMNS, **LINE_MEASURES), "mes"
        )
        kpi_schema = build_schema(
            **keys,
            clientes_unicos=COUNT,
            num_pedidos=COUNT,
            ticket_medio=FLOAT,
            total_mensual=FLOAT,
        )
        self.kpis = self._table("category_kpis", kpi_schema, "mes")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = (
            self.sales_of(batch_df, batch_id).lines().withColumn("mes", month_start())
        )
        bitmaps_df = id_bitmaps(lines_df, self.keys, ["customer_id"], line_measures())
        self.buyers.add(bitmaps_df.withColumn("mes", month_label("mes")), batch_id)

        months = collect_distinct_values(self.buyers.added_by(batch_id), "mes")
        history_df = self.buyers.read(months).withColumn(
            "n_new", (col("batch_id") == batch_id).cast("int")
        )
        totals_df = count_ids(
            history_df, self.keys, ["n_customers"], [*LINE_MEASURES, "n_new"]
        )
        updates_df = totals_df.filter(col("n_new") > 0).select(
            *self.keys, *kpi_columns()
        )
        self.kpis.rewrite(
            months, lambda existing_df: upsert(existing_df, updates_df, self.keys)
        )

    def read(self) -> DataFrame:
        """Return the current KPIs for each month and category."""
        return self.kpis.read()


class LiveOutlierAlerts(SalesStreamingJob):
    """Maintains the current outliers in daily store sales in ``alerts``.

    A late line changes its own day's total and the rolling statistics of later days. The totals have one row
    per store and day regardless of volume, so alerts are fully recomputed after each batch, which handles
    inserts, updates and deletes in one step. Even and odd batches write the totals to separate tables, so a
    replayed batch starts from the same state.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: str | None = None
    ) -> None:
        super().__init__(spark, data_dir, folder)
        keys = {"store_id": ID, "order_date": DATE}
        totals_schema = build_schema(**keys, ventas_dia=MONEY)
        self.totals = [
            self._table(f"store_days_{parity}", totals_schema)
            for parity in ("even", "odd")
        ]
        self.alerts = self._table(
            "alerts",
            build_schema(
                **keys, ventas_dia=FLOAT, media_30d=FLOAT, desviacion_30d=FLOAT
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_state = self.totals[(batch_id - 1) % 2]
        next_state = self.totals[batch_id % 2]
        order_totals_df = (
            self.sales_of(batch_df, batch_id)
            .priced()
            .having("order_date", "store_id")
            .tickets()
        )
        next_state.replace(
            aggregate_store_days(
                union_all(
                    [
                        order_totals_df,
                        previous_state.read().withColumnRenamed("ventas_dia", "amount"),
                    ]
                )
            )
        )
        self.alerts.replace(
            format_outlier_report(
                flag_outlier_days(next_state.read()).filter("is_high")
            )
        )

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self.alerts.read()


def stream_top_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the ranking job from all order lines and return the daily top ten products."""
    return LiveTopProducts(spark, data_dir, output).backfill(data_dir)


def stream_monthly_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the KPI job from all order lines and return the monthly category KPIs."""
    return LiveCategoryKpis(spark, data_dir, output).backfill(data_dir)


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the alerting job from all order lines and return the alerts that remain active."""
    return LiveOutlierAlerts(spark, data_dir, output).backfill(data_dir)
