"""Windowed mean and sample standard deviation, with an exact outlier test.

With floating point, a value equal to a constant history can exceed its mean by a rounding error and be
flagged as an outlier. The test therefore uses decimal sums and squares both sides to avoid the square root.
It falls back to floating point only when the decimals exceed 38 digits.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    sqrt,
    struct,
    try_multiply,
    try_subtract,
    try_sum,
    var_pop,
    when,
)

from tillbook.functions.money import MONEY, ratio


@dataclass(frozen=True)
class WindowFrame:
    """A window frame, defined by a window's ``rowsBetween`` or ``rangeBetween`` method and its bounds."""

    between: Callable[[int, int], WindowSpec]
    start: int
    end: int

    @property
    def window(self) -> WindowSpec:
        """The window specification with this frame applied."""
        return self.between(self.start, self.end)

    def exact_sum(self, decimal_col: Column) -> Column:
        """Sum a decimal column over the frame. Returns zero if there are no values and null on overflow.

        Spark recomputes a sliding frame for every row, which is slow for high-precision decimals. Subtracting
        two cumulative sums takes only two additions per row, and is exact for decimals.
        """

        def cumulative_sum(end: int) -> Column:
            window = self.between(Window.unboundedPreceding, end)
            return when(
                count(decimal_col).over(window) > 0, try_sum(decimal_col).over(window)
            ).otherwise(0)

        if self.start == Window.unboundedPreceding:
            return cumulative_sum(self.end)
        return try_subtract(cumulative_sum(self.end), cumulative_sum(self.start - 1))


def with_moments(
    df: DataFrame, value_col: str, frame: WindowFrame, padded_size: int | None = None
) -> DataFrame:
    """Add a ``moments`` struct with statistics for the non-null values in each row's frame.

    Its fields are ``n_values``, ``n``, ``total``, ``mean``, ``sd`` and ``spread``, the exact value of
    ``n * (n - 1) * variance``. If ``padded_size`` is set, the frame is zero-padded to that ``n``. The mean
    requires at least one value and the standard deviation two; otherwise they are null.
    """
    exact = col(value_col).cast(MONEY)
    terms = {
        "_exact": exact,
        "_square": try_multiply(exact, exact),
        "_rough": col(value_col).cast("double"),
    }
    window_aggs = {
        "_n_values": count("_rough").over(frame.window),
        "_n_squares": count("_has_square").over(frame.window),
        "_total": frame.exact_sum(col("_exact")),
        "_squares": frame.exact_sum(col("_square")),
        "_variance": var_pop("_rough").over(frame.window),
    }
    has_square = when(col("_square").isNotNull(), 1)
    stats_df = (
        df.withColumns(terms)
        .withColumn("_has_square", has_square)
        .withColumns(window_aggs)
    )

    n_values = col("_n_values")
    total = col("_total")
    spread = col("_spread")
    n = n_values if padded_size is None else lit(padded_size).cast("bigint")
    sum_sq = when(col("_n_squares") == n_values, col("_squares"))
    stats_df = stats_df.withColumn(
        "_spread", try_subtract(try_multiply(sum_sq, n), try_multiply(total, total))
    )
    approx_spread = n * n_values * col("_variance") + F.pow(total, 2) * ratio(
        n - n_values, n_values
    )
    moments = struct(
        n_values.alias("n_values"),
        n.alias("n"),
        total.alias("total"),
        spread.alias("spread"),
        ratio(total, n).alias("mean"),
        sqrt(ratio(coalesce(spread.cast("double"), approx_spread), n * (n - 1))).alias(
            "sd"
        ),
    )
    return stats_df.select(*df.columns, moments.alias("moments"))


def is_high_outlier(value: Column, moments: Column, z_threshold: float) -> Column:
    """Check whether a value is strictly above ``mean + z_threshold * sd``. Null inputs yield false."""
    z = Fraction(str(z_threshold))
    n = moments["n"]
    scaled_diff = value.cast(MONEY) * n - moments["total"]
    distance_sq = try_multiply(
        try_multiply(scaled_diff, scaled_diff), (n - 1) * z.denominator**2
    )
    threshold_sq = try_multiply(moments["spread"], n * z.numerator**2)
    float_fallback = value.cast("double") > moments["mean"] + float(z) * moments["sd"]
    return coalesce(
        (n > 1)
        & (scaled_diff > 0)
        & coalesce(distance_sq > threshold_sq, float_fallback),
        lit(False),
    )


def round_stddev_to_cents(moments: Column) -> Column:
    """Round the standard deviation half up to cents, avoiding floating-point error from the square root."""
    n = moments["n"]
    floor_cents = floor((moments["sd"] * 100).try_cast("decimal(30,4)"))
    midpoint = floor_cents * 2 + 1
    midpoint_spread = try_multiply(try_multiply(midpoint, midpoint), n * (n - 1))
    exact_spread = try_multiply(moments["spread"], lit(200**2)).cast("decimal(38,0)")
    rounds_up = coalesce(
        exact_spread >= midpoint_spread, moments["sd"] * 200 >= midpoint
    )
    return ((floor_cents + rounds_up.cast("int")) / 100).cast(MONEY)
