"""Split a backlog into batches (deliveries), so that a job can catch up in manageable increments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx


def delivery_number(backlog: DataFrame, arrival_col: str, n_deliveries: int) -> Column:
    """Return each row's zero-based delivery number by splitting a non-null column into quantile ranges.

    The first and last ranges are open-ended, so the same boundaries can be applied to another table.
    The boundaries are approximate and may differ between calls.
    """
    fractions = [number / n_deliveries for number in range(1, n_deliveries)]
    quantiles = percentile_approx(arrival_col, fractions, 100).cast("array<string>")
    bounds = backlog.agg(quantiles).first()[0] if fractions else None
    conditions = [
        col(arrival_col) >= lit(bound).cast(backlog.schema[arrival_col].dataType)
        for bound in bounds or []
    ]
    return sum((condition.cast("int") for condition in conditions), lit(0))


def split_deliveries(
    backlog: DataFrame, arrival_col: str, n_deliveries: int
) -> list[DataFrame]:
    """Split the backlog into one DataFrame per :func:`delivery_number`."""
    delivery = delivery_number(backlog, arrival_col, n_deliveries)
    return [backlog.filter(delivery == number) for number in range(n_deliveries)]
