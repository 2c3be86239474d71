"""Money arithmetic.

Amounts stay decimal until the final report output. This keeps sums exact, so ties and ranks do not
depend on the order in which partitions are aggregated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 2)


def line_amount() -> Column:
    """Return the amount charged for an order line. The unit price is already net of the discount."""
    return col("quantity") * col("unit_price")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def money_sum(amount: Column | str = "amount") -> Column:
    """Return the exact sum of the non-null amounts, or zero if there are none."""
    return zero_if_null(F.sum(amount)).cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero.

    Dividing high-precision decimals directly would keep only six fractional digits.
    """
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def mean_to_cents(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to cents, half away from zero, or null if the count is zero.

    Spark's decimal division already rounds, and double rounding can be off by a cent.
    Subtracting the remainder first makes the division exact.
    """
    doubled_cents = F.abs(total) * 200 + count
    numerator = doubled_cents - try_mod(doubled_cents, count * 2)
    abs_mean = try_divide(numerator, count * 200).cast(MONEY)
    return when(total < 0, -abs_mean).otherwise(abs_mean)
