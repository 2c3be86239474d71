"""Parsing of uploaded files (one row per file, with its contents in ``body``) into validated, typed rows."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    create_map,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    sequence,
    size,
    transform,
    trim,
    try_element_at,
    when,
)

from tillbook.functions import csv_text
from tillbook.sources.tables import (
    DATE,
    FEED_TABLES,
    ID,
    TEXT,
    feed_header,
    feed_schema,
)

LINES_PER_BLOCK = 1_000


def file_text() -> Column:
    """Return an upload's body without its byte-order mark."""
    return csv_text.strip_byte_order_mark(col("body"))


def file_skip_reason() -> Column:
    """Return the reason to skip an upload (``empty`` or ``bad_header``), or null if it can be loaded."""
    expected_headers = create_map(
        *[lit(text) for feed in FEED_TABLES for text in (feed, feed_header(feed))]
    )
    has_valid_header = csv_text.first_line(file_text()).eqNullSafe(
        try_element_at(expected_headers, col("feed"))
    )
    return when(coalesce(file_text(), lit("")) == "", "empty").when(
        ~has_valid_header, "bad_header"
    )


def explode_data_lines(uploads_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each file into one row per non-empty line after the header.

    The result has ``file_id``, the ``passthrough_cols``, ``line_no``, ``line`` and ``fields``.
    File sizes vary by orders of magnitude. To avoid skew, files are split into blocks of lines that are
    repartitioned before the expensive parsing step.
    """
    lines = col("lines")
    block_starts = sequence(lit(1), size(lines), lit(LINES_PER_BLOCK))
    blocks = transform(
        block_starts, lambda start: F.slice(lines, start, LINES_PER_BLOCK)
    )
    line_no = col("block_no") * LINES_PER_BLOCK + col("offset") + 1
    # Without the explode, the optimiser would inline the split into a downstream filter once per field it checks.
    fields = explode(array(csv_text.split_fields(col("line"))))
    return (
        uploads_df.filter(col("body").isNotNull())
        .withColumn("lines", csv_text.split_lines(col("body")))
        .select(
            "file_id", *passthrough_cols, posexplode(blocks).alias("block_no", "block")
        )
        .repartition("file_id", "block_no")
        .select("*", posexplode("block").alias("offset", "line"))
        .filter((line_no > 1) & (col("line") != ""))
        .select(
            "file_id",
            *passthrough_cols,
            line_no.alias("line_no"),
            "line",
            fields.alias("fields"),
        )
    )


def skipped_files(uploads_df: DataFrame, feed: str) -> DataFrame:
    """Return the uploads of a feed that :func:`parse_uploads` skips, with the ``reason``."""
    files_df = uploads_df.filter(col("feed") == feed).withColumn(
        "reason", file_skip_reason()
    )
    return files_df.filter(col("reason").isNotNull()).select(
        "file_id", "file_name", "received_at", "reason"
    )


def parse_uploads(uploads_df: DataFrame, feed: str) -> DataFrame:
    """Parse and validate every data line in a feed's loadable uploads.

    Each row has a ``status``, with the typed fields if it is ``ok`` and ``raw_text`` otherwise.
    Fields are trimmed, and empty fields become null. A line is ``bad_shape`` if it has malformed quoting or
    the wrong number of fields. It is ``bad_value`` if its key is missing or a number doesn't fit its
    type exactly; feeds whose only numeric columns are IDs report ``bad_id`` instead. An unparseable date
    becomes null and does not reject the line.
    """
    schema = feed_schema(feed)
    lines_df = explode_data_lines(
        uploads_df.filter((col("feed") == feed) & file_skip_reason().isNull()),
        "received_at",
    )
    trimmed_df = lines_df.withColumns(
        {f"{name}_text": _field_text(index) for index, name in enumerate(schema.names)}
    )
    typed_df = trimmed_df.withColumns(
        {
            f.name: csv_text.parse_value(col(f"{f.name}_text"), f.dataType)
            for f in schema
        }
    )

    numeric_fields = [field for field in schema if field.dataType not in (TEXT, DATE)]
    parse_failures = [
        col(f"{field.name}_text").isNotNull() & col(field.name).isNull()
        for field in numeric_fields
    ]
    has_invalid_value = reduce(
        operator.or_, parse_failures, col(schema.names[0]).isNull()
    )
    status = (
        when(~array_size("fields").eqNullSafe(len(schema)), "bad_shape")
        .when(
            has_invalid_value,
            (
                "bad_id"
                if all(field.dataType == ID for field in numeric_fields)
                else "bad_value"
            ),
        )
        .otherwise("ok")
    )
    is_ok = col("status") == "ok"
    return typed_df.withColumn("status", status).select(
        "file_id",
        "line_no",
        "received_at",
        "status",
        when(~is_ok, col("line")).alias("raw_text"),
        *[when(is_ok, col(name)).alias(name) for name in schema.names],
    )


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`parse_uploads`, with their source file, line number and arrival time."""
    return parsed_df.filter(col("status") == "ok").drop("status", "raw_text")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines rejected by :func:`parse_uploads`, with the details the sender needs to fix them."""
    return parsed_df.filter(col("status") != "ok").select(
        "file_id", "line_no", "status", "raw_text"
    )


def _field_text(index: int) -> Column:
    return nullif(trim(csv_text.unquoted(get("fields", index))), lit(""))
