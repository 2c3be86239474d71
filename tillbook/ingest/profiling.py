"""Profiling of uploads before they are loaded: file validation and schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    count_if,
    get,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    sha2,
    struct,
    transform,
    when,
)
from pyspark.sql.types import LongType

from tillbook.functions import csv_text
from tillbook.functions.money import zero_if_null
from tillbook.ingest.uploads import explode_data_lines, file_skip_reason, file_text
from tillbook.operators.joins import with_group_summary
from tillbook.sources.tables import read_table
from tillbook.sources.workspace import materialize

# Matches a newline followed by a non-empty line.
NON_EMPTY_LINE_START = r"\n(?!\r?\n|\z)"
NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
VALUE_KINDS = ("empty", "integer", "number", "date", "text")


def feed_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per uploaded file with its size, line count, status and the file it duplicates, if any.

    The status flags empty files, header drift and truncation. File bodies are read once and never shuffled.
    Duplicates are detected by their SHA-256 digest.
    """
    body = col("body")
    file_stats_df = materialize(
        read_table(spark, data_dir, "feed_files").select(
            "file_id",
            "feed",
            "received_at",
            coalesce(sha2(body, 256), lit("")).alias("digest"),
            zero_if_null(octet_length(body)).cast("bigint").alias("n_bytes"),
            zero_if_null(regexp_count(body, lit(NON_EMPTY_LINE_START)))
            .cast("bigint")
            .alias("n_lines"),
            coalesce(
                file_skip_reason(), when(body.endswith("\n"), "ok").otherwise("cut_off")
            ).alias("status"),
        )
    )
    manifest_df = with_group_summary(
        file_stats_df,
        ["feed", "digest"],
        "file_id",
        minimums={"original": struct("received_at", "file_id")},
    )
    original_id = col("original.file_id")
    duplicate_of = when(
        (col("digest") != "") & (original_id != col("file_id")), original_id
    )
    return manifest_df.select(
        "file_id",
        "feed",
        "n_bytes",
        "n_lines",
        "status",
        duplicate_of.alias("duplicate_of"),
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed column's type from all its values, and count the values of each kind.

    A single malformed value makes a column fall back to string; the counts show how close it was to a narrower
    type. Columns are matched by each file's own header, so reordered and extra columns are handled.
    """
    uploads_df = read_table(spark, data_dir, "feed_files")
    header = transform(
        csv_text.split_fields(csv_text.first_line(file_text())), csv_text.unquoted
    )
    values_df = (
        explode_data_lines(uploads_df.withColumn("header", header), "feed", "header")
        .filter(array_size("fields") == array_size("header"))
        .select("feed", "header", posexplode("fields").alias("position", "field"))
        .withColumns(
            {
                "column_name": get("header", "position"),
                "text": csv_text.unquoted(col("field")),
            }
        )
    )

    text, integer = col("text"), col("integer")
    value_kind = (
        when(text == "", "empty")
        .when(integer.isNotNull(), "integer")
        .when(csv_text.matches_fully(text, NUMBER), "number")
        .when(csv_text.parse_date(text).isNotNull(), "date")
        .otherwise("text")
    )
    column_stats_df = (
        values_df.withColumn("integer", csv_text.parse_number(text, LongType()))
        .withColumn("kind", value_kind)
        .groupBy("feed", "column_name")
        .agg(
            *[count_if(col("kind") == name).alias(f"n_{name}") for name in VALUE_KINDS],
            count_if(text != "").alias("n_filled"),
            bool_and(integer.between(-(2**31), 2**31 - 1)).alias("fits_int"),
        )
    )
    n_non_empty = col("n_filled")
    n_integers = col("n_integer")
    inferred_type = (
        when(n_non_empty == 0, "string")
        .when(
            n_integers == n_non_empty, when(col("fits_int"), "int").otherwise("bigint")
        )
        .when(n_integers + col("n_number") == n_non_empty, "double")
        .when(col("n_date") == n_non_empty, "date")
        .otherwise("string")
    )
    count_cols = [f"n_{name}" for name in VALUE_KINDS]
    return column_stats_df.select(
        "feed", "column_name", inferred_type.alias("inferred_type"), *count_cols
    )
