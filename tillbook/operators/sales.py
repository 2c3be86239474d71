"""Sale lines: order lines that match both an order and a product.

Duplicate rows are retained and counted. Each report picks the join order that suits its grain:

* by product: aggregate :meth:`Sales.with_orders` before joining the catalogue, which reduces a best
  seller to one row per group;
* by order, store or customer: :meth:`Sales.per_order` aggregates before joining the order headers, which
  reduces a bulk order to one row;
* otherwise use :meth:`Sales.lines`, whose two plain joins can be split by Spark's adaptive skew join.

Do not group by a join key directly after the join. Spark would reuse the join's partitioning for the
aggregation and, to preserve it, leave a hot key in one task.

The adaptive skew join does not handle duplicate lines, so they are salted; see :mod:`tillbook.operators.copies`.

No join is forced to broadcast. Orders and the catalogue grow over time, so Spark chooses a strategy by size.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.functions.money import line_amount
from tillbook.operators.copies import SkewedLines, JoinSpec, join_lines
from tillbook.operators.joins import build_range_filter
from tillbook.sources.tables import read_table


@dataclass(frozen=True)
class Sales:
    """Order lines, order headers and the product catalogue, before joining."""

    items: DataFrame
    orders: DataFrame
    products: DataFrame
    heavy_lines: SkewedLines | None = None

    def __post_init__(self) -> None:
        """Reuse the parent instance's skew information if ``items`` is unchanged; otherwise recreate it."""
        parent_skew = self.heavy_lines
        if parent_skew is None or parent_skew.lines is not self.items:
            may_have_duplicates = parent_skew is None or parent_skew.may_have_copies
            object.__setattr__(
                self, "heavy_lines", SkewedLines(self.items, may_have_duplicates)
            )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Sales":
        """Read the order line, order and product Parquet tables from ``data_dir``."""
        return cls(
            *(
                read_table(spark, data_dir, name)
                for name in ("order_items", "shop_orders", "shop_products")
            )
        )

    @property
    def order_link(self) -> JoinSpec:
        """The join spec for orders. Drops the order's ``received_at`` in favour of the line's."""
        return JoinSpec(self.orders.drop("received_at"), "order_id")

    @property
    def product_link(self) -> JoinSpec:
        """The join spec for products."""
        return JoinSpec(self.products, "product_id")

    def where_items(self, condition: Column) -> "Sales":
        """Filter the order lines by a condition."""
        return replace(self, items=self.items.filter(condition))

    def where_orders(self, condition: Column) -> "Sales":
        """Filter the orders by a condition."""
        return replace(self, orders=self.orders.filter(condition))

    def priced(self) -> "Sales":
        """Keep lines with a non-null quantity and unit price."""
        return self.where_items(
            col("quantity").isNotNull() & col("unit_price").isNotNull()
        )

    def without_copies(self) -> "Sales":
        """Deduplicate lines by ``order_item_id``."""
        deduped_df = self.items.dropDuplicates(["order_item_id"])
        return replace(
            self,
            items=deduped_df,
            heavy_lines=SkewedLines(deduped_df, may_have_copies=False),
        )

    def having(self, *columns: str) -> "Sales":
        """Keep orders where all the given columns are non-null."""
        sales = self
        for column in columns:
            sales = sales.where_orders(col(column).isNotNull())
        return sales

    def around(self, recent_df: DataFrame) -> "Sales":
        """Filter to a few order id ranges covering ``recent_df``. Ids increase over time, enabling data skipping."""
        in_range = build_range_filter(recent_df, "order_id")
        return self.where_items(in_range).where_orders(in_range)

    def lines(self) -> DataFrame:
        """Return every sale line with its ``amount`` and its order and product columns."""
        return self.joined(self.order_link, self.product_link)

    def with_products(self) -> DataFrame:
        """Join lines to products and add ``amount``. The caller must still drop lines with no matching order."""
        return self.joined(self.product_link)

    def with_orders(self) -> DataFrame:
        """Join lines to orders and add ``amount``. The caller must still drop lines with no matching product."""
        return self.joined(self.order_link)

    def in_catalogue(self, df: DataFrame) -> DataFrame:
        """Keep rows whose ``product_id`` exists in the catalogue."""
        return df.join(self.products, "product_id", "left_semi").select(df.columns)

    def per_order(self, *agg_exprs: Column, by: Sequence[str] = ()) -> DataFrame:
        """Aggregate sale lines by order and any line or product columns in ``by``, then join the order headers."""
        return (
            self.with_products()
            .groupBy("order_id", *by)
            .agg(*agg_exprs)
            .join(*self.order_link)
        )

    def tickets(self) -> DataFrame:
        """Return each order that has sale lines, with its total ``amount``."""
        return self.per_order(F.sum("amount").alias("amount"))

    def joined(self, *join_specs: JoinSpec) -> DataFrame:
        """Add ``amount`` to the lines and apply the joins in order."""
        return join_lines(
            self.items.withColumn("amount", line_amount()),
            *join_specs,
            heavy_lines=self.heavy_lines
        )


class JoinedSales(Sales):
    """Sales whose ``items`` are materialized sale lines, so that several steps can reuse one join.

    The lines include ``amount`` and any other columns that were materialized with them.
    """

    def where_orders(self, condition: Column) -> "Sales":
        raise TypeError(
            "Orders have to be filtered before the lines are joined to them."
        )

    def joined(self, *join_specs: JoinSpec) -> DataFrame:
        """Return the materialized lines, which are already joined to orders and products."""
        return self.items
