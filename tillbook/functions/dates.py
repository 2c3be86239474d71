"""Date key and arrival time expressions that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, date_format, lit, month, trunc, year


def month_start(date_col: Column | str = "order_date") -> Column:
    """Return the first day of the month, a cheaper grouping key for large tables than the month label."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str = "order_date") -> Column:
    """Format the month as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str = "order_date") -> Column:
    """Return an integer index in which consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col)


def received_date() -> Column:
    """Return the date on which head office received a row."""
    return col("received_at").cast("date")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A plain literal would be interpreted in the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def received_before(cutoff: datetime) -> Column:
    """Return whether head office received a row before the cutoff."""
    return col("received_at") < timestamp_ntz_literal(cutoff)
