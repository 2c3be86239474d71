import random
import statistics
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, pmod, rank, repeat, when

from tests.comparison import assert_same_rows, physical_plan
from tillbook.functions.money import mean_to_cents
from tillbook.operators.changes import (
    apply_increments_idempotently,
    get_latest_per_key,
    upsert,
)
from tillbook.operators.joins import (
    MAX_BROADCAST_BYTES,
    MAX_FIELD_BYTES,
    with_join_hint,
    with_group_summary,
    explode_positions,
)
from tillbook.operators.moments import WindowFrame, round_stddev_to_cents, with_moments
from tillbook.operators.ranking import (
    rank_distinct_values_desc,
    index_distinct_values,
    with_running_totals,
)

CENT = Decimal("0.01")


def create_skewed_df(spark, n_rows=3000):
    """Create a DataFrame with a null group key in half of the rows and many tied or null values."""
    value = nullif(pmod(F.hash("id"), 50), lit(0))
    return spark.range(n_rows).select(
        "id", when(col("id") % 2 == 1, col("id") % 7).alias("g"), value.alias("v")
    )


def test_running_totals_match_naive_window(spark):
    df = create_skewed_df(spark)
    window = Window.partitionBy("g")
    preceding_sum = F.sum("id").over(window.orderBy(desc("v"), "id")) - col("id")
    totals_df = with_running_totals(df, ["g"], [desc("v"), "id"], {"ids": col("id")})
    assert_same_rows(
        totals_df.collect(),
        df.select("*", preceding_sum, F.sum("id").over(window)).collect(),
    )


def test_descending_ranks_match_naive_window(spark):
    df = create_skewed_df(spark)
    expected_df = df.select(
        "g", "v", rank().over(Window.partitionBy("g").orderBy(desc("v")))
    ).distinct()
    assert_same_rows(
        rank_distinct_values_desc(df, ["g"], "v").collect(), expected_df.collect()
    )


def test_strings_are_indexed_in_code_point_order(spark):
    words = ["b", "B", "Ó", "z", "", " ", "ｚ", "🌿"]
    df = spark.createDataFrame([(word,) for word in [*words, "b", None]], "word string")
    assert_same_rows(
        index_distinct_values(df, "word", "number").collect(),
        enumerate(sorted(words), start=1),
    )


def test_group_summary_matches_naive_window(spark):
    df = create_skewed_df(spark).fillna(-1, "g")
    window = Window.partitionBy("g")
    summary_df = with_group_summary(
        df, ["g"], "id", sums={"total": col("v")}, minimums={"least": col("id")}
    )
    expected_df = df.select("id", F.sum("v").over(window), F.min("id").over(window))
    assert_same_rows(
        summary_df.select("id", "total", "least").collect(), expected_df.collect()
    )


def test_exploded_positions_are_contiguous_across_blocks(spark):
    positions_df = explode_positions(spark.range(-1, 9), col("id"), "position", block=3)
    assert_same_rows(
        positions_df.collect(),
        [(last, n) for last in range(9) for n in range(1, last + 1)],
    )


def test_lookup_is_broadcast_only_within_size_limit(spark):
    def get_join_plan(text_bytes):
        lookup_df = spark.range(4).withColumn("text", repeat(lit("x"), text_bytes))
        return physical_plan(spark.range(5).join(with_join_hint(lookup_df), "id"))

    assert "BroadcastHashJoin" in get_join_plan(
        MAX_BROADCAST_BYTES // 4 - 2 * MAX_FIELD_BYTES
    )
    assert "Broadcast" not in get_join_plan(MAX_BROADCAST_BYTES // 4)


def test_mean_avoids_double_rounding(spark):
    cases = [
        ("0.01", 2),
        ("-0.01", 2),
        ("0.01", 3),
        ("1000.00", 200_001),
        ("-1000.00", 200_001),
        ("1E+25", 7),
    ]
    df = spark.createDataFrame(
        [(Decimal(total), n) for total, n in cases], "total decimal(38,2), n bigint"
    )
    with localcontext(prec=60):
        for total, n, mean in df.select(
            "*", mean_to_cents(col("total"), col("n"))
        ).collect():
            assert mean == (total / n).quantize(CENT, ROUND_HALF_UP)


def test_stddev_rounds_half_cent_up(spark):
    rng = random.Random(3)
    groups = [
        [base, base, base, base + step]
        for base in (0, 7, 123_456_789)
        for step in range(1, 120, 2)
    ]
    groups += [[rng.randint(-(10**7), 10**7) for _ in range(4)] for _ in range(100)]
    values = [(g, v * CENT) for g, cents in enumerate(groups) for v in cents]
    df = spark.createDataFrame(values, "g int, v decimal(15,2)")
    moments_df = with_moments(
        df, "v", WindowFrame(Window.partitionBy("g").orderBy("v").rowsBetween, -3, 0)
    )
    rounded_df = moments_df.filter("moments.n = 4").select(
        "g", round_stddev_to_cents(col("moments"))
    )
    expected_stddevs = [
        statistics.stdev(v * CENT for v in cents).quantize(CENT, ROUND_HALF_UP)
        for cents in groups
    ]
    assert_same_rows(rounded_df.collect(), enumerate(expected_stddevs))


def test_latest_per_key_preserves_nulls(spark):
    df = spark.createDataFrame(
        [(1, None, "first"), (1, 2, None), (1, 1, "old")],
        "key int, version int, note string",
    )
    assert_same_rows(
        get_latest_per_key(df, ["key"], ["version"]).collect(), [(1, 2, None)]
    )


def test_upsert_matches_null_keys(spark):
    target_df, source_df = (
        spark.createDataFrame(rows, "key int, n int")
        for rows in ([(None, 1), (1, 1)], [(None, 5)])
    )
    assert_same_rows(
        upsert(target_df, source_df, ["key"]).collect(), [(None, 5), (1, 1)]
    )


def test_replaying_partially_applied_batch_is_idempotent(spark):
    rows = [(None, 1, 3), (1, 12, 4), (2, None, 0), (3, 9, 1)]
    target_df = spark.createDataFrame(rows, "key int, n int, batch_id bigint")
    increments_df = spark.createDataFrame(
        [(None, 10), (1, 10), (2, None), (4, 10)], "key int, n int"
    )
    updated_df = apply_increments_idempotently(
        target_df, increments_df, ["key"], ["n"], 4
    )
    expected = [(None, 11, 4), (1, 12, 4), (2, None, 4), (3, 9, 1), (4, 10, 4)]
    assert_same_rows(updated_df.collect(), expected)
    assert_same_rows(
        apply_increments_idempotently(
            updated_df, increments_df, ["key"], ["n"], 4
        ).collect(),
        expected,
    )
