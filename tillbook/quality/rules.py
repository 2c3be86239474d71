"""Count data quality rule violations in the raw feed. Rows are not deduplicated before counting."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    substring,
    upper,
    when,
)

from tillbook import business
from tillbook.functions.money import zero_if_null
from tillbook.operators.joins import union_all
from tillbook.sources.tables import read_table


def feed_key_checks(
    spark: SparkSession, data_dir: str, max_lines: int = business.MAX_LINES_PER_ORDER
) -> DataFrame:
    """Count violations of key uniqueness, referential integrity and the allowed number of lines per order.

    For each foreign key, both tables are counted by key before joining. That single join covers all
    rules on both tables, and a hot or null key contributes only one row to it.
    """
    items, orders, products, customers, stores = (
        read_table(spark, data_dir, name)
        for name in (
            "order_items",
            "shop_orders",
            "shop_products",
            "shop_customers",
            "shop_stores",
        )
    )
    children = col("children")
    parents = col("parents")
    lines = col("lines")

    def check_foreign_key(
        counts: DataFrame, child: str, parent_df: DataFrame, parent: str, *rules: Column
    ) -> DataFrame:
        key = parent_df.columns[0]
        joined = counts.join(
            parent_df.groupBy(key).agg(count("*").alias("parents")), key, "full"
        )
        orphans = _rule_result(
            child,
            f"{key.removesuffix('_id')}_exists",
            children,
            when(parents.isNull(), children),
        )
        return _aggregate_rule_results(
            joined,
            [orphans, _rule_result(parent, "unique_key", parents, parents - 1), *rules],
        )

    def count_by_key(table: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
        return table.groupBy(key).agg(count("*").alias("children"), *extra_aggs)

    line_rules = [
        _rule_result("order_items", "unique_key", children, children - lines),
        _rule_result(
            "shop_orders", "has_items", parents, when(children.isNull(), parents)
        ),
        _rule_result(
            "shop_orders", "max_items", parents, when(lines > max_lines, parents)
        ),
    ]
    lines_per_order = count_by_key(
        items, "order_id", count_distinct("order_item_id").alias("lines")
    )
    return union_all(
        [
            check_foreign_key(
                lines_per_order, "order_items", orders, "shop_orders", *line_rules
            ),
            check_foreign_key(
                count_by_key(items, "product_id"),
                "order_items",
                products,
                "shop_products",
            ),
            check_foreign_key(
                count_by_key(orders, "customer_id"),
                "shop_orders",
                customers,
                "shop_customers",
            ),
            check_foreign_key(
                count_by_key(orders, "store_id"), "shop_orders", stores, "shop_stores"
            ),
        ]
    )


def _rule_result(
    table_name: str, rule: str, checked: Column, violations: Column
) -> Column:
    return struct(
        lit(table_name).alias("table_name"),
        lit(rule).alias("rule"),
        zero_if_null(F.sum(checked)).alias("checked"),
        zero_if_null(F.sum(violations)).alias("violations"),
    )


def check_values(
    table: DataFrame, table_name: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Count checked rows, missing values and violations for each rule in a single pass over the table.

    Each rule is a condition that is true for valid rows and null when a required value is missing.
    """
    rule_results = [
        struct(
            lit(table_name).alias("table_name"),
            lit(rule).alias("rule"),
            count("*").alias("checked"),
            count_if(condition.isNull()).alias("missing"),
            count_if(~condition).alias("violations"),
        )
        for rule, condition in rules.items()
    ]
    return _aggregate_rule_results(table, rule_results)


def feed_value_checks(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = business.CATEGORIES,
    payment_methods: Sequence[str] = business.PAYMENT_METHODS,
    first_day: date = business.TRADING_START,
    last_day: date = business.REPORT_DAY,
) -> DataFrame:
    """Count violations of the range, allowed-value, naming and date rules, reporting missing values separately."""
    rules = {
        "order_items": {
            "quantity": col("quantity") >= 1,
            "discount": col("discount").between(0, business.MAX_DISCOUNT),
        },
        "shop_orders": {
            "payment_method": col("payment_method").isin(*payment_methods),
            "order_date": col("order_date").between(first_day, last_day),
        },
        "shop_products": {
            "list_price": col("list_price") >= business.MIN_LIST_PRICE,
            "category": col("category").isin(*categories),
            "name_prefix": col("product_name").startswith(
                upper(substring("category", 1, 3))
            ),
        },
    }
    return union_all(
        check_values(read_table(spark, data_dir, name), name, rules[name])
        for name in rules
    )


def _aggregate_rule_results(df: DataFrame, rule_results: list[Column]) -> DataFrame:
    return df.agg(array(*rule_results).alias("findings")).select(inline("findings"))
