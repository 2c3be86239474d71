"""Detect duplicate customer accounts, which inflate unique customer counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, lower, struct, trim

from tillbook.functions.money import zero_if_null
from tillbook.operators.joins import with_group_summary
from tillbook.sources.tables import read_table
from tillbook.sources.workspace import materialize


def duplicate_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with the same trimmed, lowercased email address and mark the oldest as the one to keep.

    A placeholder address can be a hot key shared by many accounts, so groups are aggregated in shards.
    """
    customers = read_table(spark, data_dir, "shop_customers").filter(
        col("email").contains("@")
    )
    order_counts = (
        read_table(spark, data_dir, "shop_orders")
        .groupBy("customer_id")
        .agg(count("*").alias("n_orders"))
    )
    accounts = materialize(
        customers.select(
            "customer_id", lower(trim("email")).alias("email_key"), "signup_date"
        )
        .distinct()
        .join(order_counts, "customer_id", "left")
        .withColumn("n_orders", zero_if_null("n_orders"))
    )
    signup_sort_key = struct(
        col("signup_date").isNull().alias("undated"), "signup_date", "customer_id"
    )
    groups = with_group_summary(
        accounts,
        ["email_key"],
        "customer_id",
        sums={"n_accounts": lit(1), "group_orders": col("n_orders")},
        minimums={"oldest": signup_sort_key},
    )
    return groups.filter(col("n_accounts") > 1).select(
        "customer_id",
        "email_key",
        "n_accounts",
        col("oldest.customer_id").alias("keep_customer_id"),
        "n_orders",
        "group_orders",
    )
