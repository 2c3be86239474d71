"""Estimate how order line quantity responds to discount."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_r2, regr_slope, when

from tillbook.business import MAX_DISCOUNT
from tillbook.operators.sales import Sales


def discount_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ``quantity = intercept + slope * discount`` to each category's regular sales by least squares.

    The coefficients are null if the discount is constant. ``r_squared`` is null if either variable is constant.
    """
    is_regular = (col("quantity") >= 1) & col("discount").between(0, MAX_DISCOUNT)
    lines = Sales.read(spark, data_dir).where_items(is_regular).lines()
    discount_varies, quantity_varies = (
        F.min(column) < F.max(column) for column in ("discount", "quantity")
    )
    return lines.groupBy("category").agg(
        count("*").alias("n_lines"),
        when(discount_varies, regr_intercept("quantity", "discount")).alias(
            "intercept"
        ),
        when(discount_varies, regr_slope("quantity", "discount")).alias("slope"),
        when(discount_varies & quantity_varies, regr_r2("quantity", "discount")).alias(
            "r_squared"
        ),
    )
