"""Shared helpers for document DataFrames: row keys, sampling, checkpointing and joins."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    create_map,
    desc,
    explode,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillbook.operators.joins import with_join_hint, get_shuffle_partitions
from tillbook.session import sql_setting
from tillbook.sources.workspace import materialize, release

ROW_KEY_SCHEMA = "row_key struct<doc_id: bigint, text_hash: bigint>"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def row_key() -> Column:
    """Build the composite key (document id, text hash) that joins intermediate results back to their documents.

    Unlike the id alone, it handles null and duplicate ids. Unlike a row number, it is deterministic across task
    retries. Rows with the same key are considered duplicates.
    """
    fields = [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]
    return struct(*fields).alias("row_key")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only ``row_key`` and ``text`` to avoid name collisions with an operator's own columns."""
    return documents.select(row_key(), text_or_empty().alias("text"))


def fold_number(n_folds: int) -> Column:
    """Assign a fold from the CRC-32 of ``doc_id`` cast to string. Returns null for a null id."""
    return crc32(col("doc_id").cast("string")) % n_folds


def hash_to_uniform(key: Column) -> Column:
    """Hash a key to a deterministic pseudorandom value in [0, 1)."""
    return shiftrightunsigned(xxhash64(key), 11) / float(1 << 53)


def balanced_sample(
    df: DataFrame, label_col: str, key: Column, max_rows: int
) -> DataFrame:
    """Take a stratified sample by hashing ``key``, giving each class an equal expected share of ``max_rows``.

    ``label_col`` must not contain nulls. Rare classes keep all their rows. Adds ``draw``, the row's pseudorandom
    sampling value, and ``weight``, its inverse sampling probability.
    """
    label_counts = (
        df.groupBy(label_col)
        .count()
        .orderBy(desc("count"), label_col)
        .limit(max_rows)
        .collect()
    )
    label_weights = [
        lit(item)
        for label, count in label_counts
        for item in (label, max(count * len(label_counts) / max_rows, 1.0))
    ]
    weight = create_map(*label_weights)[col(label_col)] if label_counts else lit(1.0)
    return df.withColumns(
        {"weight": weight, "draw": hash_to_uniform(key) * weight}
    ).filter(col("draw") < 1)


def limit_sample(checkpointed: DataFrame, max_rows: int) -> DataFrame:
    """Enforce a hard limit on a checkpointed sample by keeping the ``max_rows`` rows with the lowest ``draw``."""
    threshold = (
        checkpointed.select("draw")
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    candidates = checkpointed.filter(col("draw") <= lit(threshold))
    return (
        candidates
        if candidates.count() <= max_rows
        else candidates.orderBy("draw").limit(max_rows)
    )


def collect_sample(sample_df: DataFrame, max_rows: int) -> pa.Table:
    """Collect the result of :func:`limit_sample` to the driver for model fitting, sorted by ascending ``draw``."""
    checkpointed = checkpoint_rows(sample_df)
    sample = limit_sample(checkpointed, max_rows).toArrow()
    release(checkpointed)
    return sample.sort_by("draw")


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and immediately clean up its upstream shuffle files."""
    with sql_setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df)


def join_with_hot_keys(
    df: DataFrame, lookup_df: DataFrame, join_key: str, weight_col: str, salt_by: Column
) -> DataFrame:
    """Run a skew-resistant inner join against a checkpointed lookup table with one row of numeric values per key.

    ``weight_col`` is a lookup column that increases with the key's row count. Only the hottest keys, two per shuffle
    partition, can overload a partition. Their values are broadcast and their rows are salted by ``salt_by``.
    """
    values = struct(*(name for name in lookup_df.columns if name != join_key))
    hot_keys = (
        lookup_df.orderBy(desc(weight_col), join_key)
        .limit(2 * get_shuffle_partitions(df))
        .select(join_key, values.alias("hot"))
    )
    # The optimizer would fold a literal salt into a filter, leaving the rows shuffled by the join key alone.
    salted_lookup = lookup_df.select(
        join_key, explode(lit([0])).alias("salt"), values.alias("usual")
    )
    return (
        df.join(broadcast(hot_keys), join_key, "left")
        .withColumn("salt", when(col("hot").isNull(), 0).otherwise(F.hash(salt_by)))
        .join(salted_lookup.hint("merge"), [join_key, "salt"], "left")
        .withColumn("found", coalesce("hot", "usual"))
        .filter(col("found").isNotNull())
        .select(*df.columns, "found.*")
    )


def semi_join_on_row_key(documents: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is in ``keys_to_keep``, deduplicated by key and with all columns."""
    tiebreaker = struct(
        *(documents[f"`{name}`"] for name in documents.columns if name != "text")
    ).cast("string")
    keyed = documents.select(
        row_key(), tiebreaker.alias("others"), struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("others"))
    deduplicated = keyed.withColumn("repeat", row_number).filter(col("repeat") == 1)
    return deduplicated.join(
        checkpoint_rows(keys_to_keep.select("row_key")), "row_key", "left_semi"
    ).select("row.*")


def anti_join_on_row_key(documents: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``keys_to_drop``, with all columns."""
    keyed = documents.select(row_key(), struct("*").alias("row"))
    distinct_keys = with_join_hint(keys_to_drop.select("row_key.*").distinct()).select(
        struct("*").alias("row_key")
    )
    return keyed.join(distinct_keys, "row_key", "left_anti").select("row.*")
