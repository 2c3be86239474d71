"""Read and write raw tables as CSV feeds: UTF-8, a header in every file and RFC 4180 quoting.

Callers choose between two readers. Neither reader's behavior depends on file size.

* :func:`read_delivered_feed` reads files as delivered by senders. Each line is one row, so a malformed line does not
  affect other rows, line endings may be mixed, and large files are split across tasks.
* :func:`read_exported` reads well-formed files that may contain multiline values, such as :func:`write_feed` output.
  An unmatched quote would merge the following rows into one value, so malformed quoting raises an error.
"""

import os
import re
import uuid
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    regexp_count,
    right,
    sha2,
    split,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, DecimalType, StructField

from tillbook.functions import csv_text
from tillbook.operators.joins import with_join_hint, union_all
from tillbook.session import run_concurrently, estimated_bytes
from tillbook.sources import files
from tillbook.sources.partitioned import collect_distinct_values
from tillbook.sources.tables import TEXT, feed_header, feed_schema, build_schema
from tillbook.sources.workspace import cached, materialize, release

CRLF = "\r\n"

FILES_PER_FOLDER = 1_000
# A feed's subfolders are listed and read in batches to avoid holding the full file listing in memory.
FOLDERS_PER_BATCH = 32
MAX_CONCURRENT_BATCHES = 2
TEXT_BYTES_PER_TASK = 32 * 1024 * 1024

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


class FeedError(RuntimeError):
    """Raised when a feed cannot be read as requested. The message is user-facing."""


@dataclass(frozen=True)
class DeliveredFeed:
    """A feed's typed ``rows`` and the header validation result of its ``files`` (``file``, ``first_line``, ``is_read``)."""

    rows: DataFrame
    files: DataFrame


def feed_path(folder: str, feed: str) -> str:
    """Return the path of a feed, which may be a single file or a folder of files."""
    return f"{folder}/{feed}.csv"


def write_feed(
    table: DataFrame, folder: str, feed: str, keep_empty_text: bool = False
) -> None:
    """Overwrite a feed with a table's rows, one file per partition, with CRLF line endings.

    Empty strings are written like nulls, or as a pair of quotes if ``keep_empty_text`` is set.

    Lines are formatted manually because Spark's CSV writer, when configured for CRLF, also rewrites
    line breaks inside values. Spark writes a file for the first partition even if it is empty,
    so that partition gets a placeholder row, which produces a header-only file.
    """
    placeholder = table.sparkSession.range(1, numPartitions=1).select(
        lit(None).cast(TEXT).alias("line")
    )
    fields = [_format_csv_field(field, keep_empty_text) for field in feed_schema(feed)]
    lines = placeholder.union(table.select(concat_ws(",", *fields)))
    is_first_row = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    text = concat_ws(CRLF, when(is_first_row, feed_header(feed)), "line")
    writer = lines.select(text).write.mode("overwrite").option("maxRecordsPerFile", 0)
    writer.text(feed_path(folder, feed), lineSep=CRLF)


def _format_csv_field(field: StructField, keep_empty_text: bool) -> Column:
    text = col(field.name).cast("string")
    if field.dataType == TEXT:
        text = when((text == "") & keep_empty_text, '""').otherwise(
            csv_text.quote_if_needed(text)
        )
    return coalesce(text, lit(""))


def land_uploads(uploads: DataFrame, folder: str, feed: str) -> None:
    """Overwrite a feed with one file per distinct upload ``body``, preserved byte for byte.

    The files are hash-partitioned into subfolders of about ``FILES_PER_FOLDER`` files each.
    """
    path = feed_path(folder, feed)
    body = col("body")
    feed_uploads = uploads.filter(col("feed") == feed)
    part = pmod(xxhash64(body), lit(feed_uploads.count() // FILES_PER_FOLDER + 1))
    bodies = (
        feed_uploads.filter(body.isNotNull())
        .select(body)
        .distinct()
        .withColumn("part", part)
    )
    if mounted := files.get_mounted_path(uploads.sparkSession, path):
        _write_via_mount(bodies, path, mounted)
    else:
        _write_via_hadoop(bodies, path)


def _write_via_mount(bodies: DataFrame, path: str, mounted: str) -> None:
    """Write files directly from the tasks to a mounted folder, bypassing the Hadoop client.

    On a mount, Hadoop adds a checksum file per data file and, without its native library, spawns a process for each.
    Files are named by content hash and never truncated, so writes are idempotent, even across concurrent task attempts.
    """

    def write_batches(batches):
        for batch in batches:
            parts, names, contents = (column.to_pylist() for column in batch.columns)
            for part in set(parts):
                os.makedirs(f"{mounted}/part={part}", exist_ok=True)
            for part, name, content in zip(parts, names, contents):
                with open(
                    os.open(
                        f"{mounted}/part={part}/{name}.txt",
                        os.O_WRONLY | os.O_CREAT,
                        0o666,
                    ),
                    "wb",
                ) as file:
                    file.write(content)
        yield from ()

    output_files = bodies.select(
        "part", sha2("body", 256).alias("name"), col("body").cast("binary")
    )
    # Spark's writer receives no rows. It clears the old feed before the tasks start and writes _SUCCESS afterwards.
    output_files.mapInArrow(write_batches, build_schema(line=TEXT)).write.mode(
        "overwrite"
    ).text(path)


def _write_via_hadoop(bodies: DataFrame, path: str) -> None:
    """Write each body as a single-record file.

    Spark's writer ends every file with a line separator, so each body's last character is used as the separator.
    This requires an extra write for each distinct last character among truncated files. A write may also leave a
    zero-byte file, which readers ignore.
    """
    spark = bodies.sparkSession
    body = col("body")
    ending = col("ending")
    prefix = left(body, length(body) - 1)
    split_bodies = bodies.select(
        "part", right(body, lit(1)).alias("ending"), prefix.alias("rest")
    )

    def write_bodies(
        rows: DataFrame, last_char: str, destination: str, *partition_cols: str
    ) -> None:
        writer = (
            rows.filter(ending == last_char)
            .select("rest", *partition_cols)
            .write.partitionBy(*partition_cols)
        )
        writer.mode("overwrite").option("maxRecordsPerFile", 1).text(
            destination, lineSep=last_char
        )

    with cached(split_bodies):
        write_bodies(split_bodies, "\n", path, "part")
        truncated = materialize(split_bodies.filter(ending != "\n").hint("rebalance"))
    endings = collect_distinct_values(truncated, ending)
    run_concurrently(
        spark,
        lambda char: write_bodies(truncated, char, f"{path}/cut-off-{ord(char):x}"),
        filter(None, endings),
    )
    if "" in endings:
        files.touch(spark, f"{path}/empty.txt")
    release(truncated)


def read_delivered_feed(spark: SparkSession, folder: str, feed: str) -> DeliveredFeed:
    """Parse a feed line by line into its declared schema, skipping files whose first line is not the expected header.

    Lines end at CRLF or LF, even inside quotes, and blank lines are skipped. Fields are trimmed, and extra fields are
    ignored. Missing fields, values that do not strictly match their type, and a badly quoted field and all fields after
    it become null. As elsewhere in Spark, files whose names start with a dot or an underscore are ignored.
    """
    schema = feed_schema(feed)
    header = feed_header(feed)
    line = col("line")
    lines = _read_numbered_lines(spark, feed_path(folder, feed))
    first_split = lines.filter(col("split_start") == 0)
    header_checks = materialize(
        first_split.groupBy("file").agg(
            min_by(line == header, "number").alias("is_read")
        )
    )
    rejected_files = with_join_hint(
        header_checks.filter(~col("is_read")).select("file")
    )
    # Spark uses a sort-based aggregate for strings, so only extract the first line of rejected files.
    first_line = min_by(left(line, lit(1000)), "number").alias("first_line")
    rejected_headers = (
        first_split.join(rejected_files, "file", "left_semi")
        .groupBy("file")
        .agg(first_line, lit(False).alias("is_read"))
    )
    file_statuses = materialize(rejected_headers).unionByName(
        header_checks.filter("is_read").withColumn("first_line", lit(header))
    )

    accepted_lines = lines.join(rejected_files, "file", "left_anti")
    # Without the explode, Spark would inline the split into downstream filters once for every field they reference.
    fields = explode(array(csv_text.split_leading_fields(line))).alias("fields")
    tokenized = accepted_lines.filter(~line.isin("", header)).select(fields)
    typed_cols = [
        csv_text.parse_field(get("fields", index), field.dataType)
        for index, field in enumerate(schema)
    ]
    return DeliveredFeed(
        tokenized.select(typed_cols).toDF(*schema.names), file_statuses
    )


def read_exported(
    spark: SparkSession, folder: str, feed: str, line_end: str = CRLF
) -> DataFrame:
    """Read well-formed files into the feed's declared schema, preserving strings exactly. Invalid values become null.

    A header mismatch or malformed quoting is an error. If the feed has string columns, each file is read by one task.
    """
    schema = feed_schema(feed)
    # The CSV reader would roll 30 February over into March and parse "6,5" as 65; casting rejects both.
    read_types = {
        f.name: TEXT if isinstance(f.dataType, DateType | DecimalType) else f.dataType
        for f in schema
    }
    rows = _build_csv_reader(spark, folder, feed, line_end).csv(
        feed_path(folder, feed), build_schema(**read_types)
    )
    return cast_to_feed_schema(rows, feed)


def read_feed_with_inferred_schema(
    spark: SparkSession, folder: str, feed: str, multi_line_end: str | None = None
) -> DataFrame:
    """Read a feed, taking column names from its header and inferring types in an extra pass.

    Each line is one row, unless ``multi_line_end`` gives the line ending of files suitable for :func:`read_exported`.
    """
    return _build_csv_reader(spark, folder, feed, multi_line_end).csv(
        feed_path(folder, feed), inferSchema=True
    )


def cast_to_feed_schema(rows: DataFrame, feed: str) -> DataFrame:
    """Select the feed's columns in schema order and cast them to their declared types."""
    return rows.select(
        [col(field.name).try_cast(field.dataType) for field in feed_schema(feed)]
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a feed like :func:`_read_lines`, adding a ``number`` that increases within each file split.

    Opening a small file costs more than reading it. Files in subfolders are therefore opened once, many per task, and
    their lines are materialized for later passes.
    """

    def read_numbered(paths: list[str]) -> DataFrame:
        return _read_lines(spark, paths).withColumn(
            "number", monotonically_increasing_id()
        )

    def materialize_batch(paths: list[str]) -> DataFrame:
        lines = read_numbered(paths)
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            estimated_bytes(lines) // TEXT_BYTES_PER_TASK,
        )
        return materialize(lines.coalesce(n_tasks))

    parts, small_file_dfs = files.list_data_subfolders(spark, path), []
    if not parts:
        return read_numbered([path])
    if mounted := files.get_mounted_path(spark, path):
        mounted_lines = materialize(_read_small_file_lines(spark, mounted, parts))
        small_file_dfs = [mounted_lines.filter(col("file").isNotNull()).drop("part")]
        parts = collect_distinct_values(
            mounted_lines.filter(col("file").isNull()), "part"
        )
    paths = [f"{path}/{part}" for part in parts]
    batches = [
        paths[start : start + FOLDERS_PER_BATCH]
        for start in range(0, len(paths), FOLDERS_PER_BATCH)
    ]
    return union_all(
        [
            *small_file_dfs,
            *run_concurrently(
                spark, materialize_batch, batches, MAX_CONCURRENT_BATCHES
            ),
        ]
    )


def _read_small_file_lines(
    spark: SparkSession, mounted: str, parts: list[str]
) -> DataFrame:
    """Read numbered lines from each ``part`` of a mounted feed. Tasks list and read files without the Hadoop client.

    A part that is too large for one task, or that contains anything but plain text files, falls back to Spark's reader.
    It is flagged by a single row with a null ``file``.
    """

    def is_plain_text_file(entry: os.DirEntry) -> bool:
        return entry.is_file() and bool(
            re.fullmatch(r"(?!_)[\w .-]+\.(csv|txt)", entry.name, re.ASCII)
        )

    def read_parts(batches):
        schema = pa.schema(
            {"part": pa.string(), "file": pa.string(), "body": pa.binary()}
        )
        for part in (
            parts[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            entries = [
                e
                for e in os.scandir(f"{mounted}/{part}")
                if not e.name.startswith((".", "_SUCCESS"))
            ]
            rows = [{"part": part}]
            if (
                all(map(is_plain_text_file, entries))
                and sum(e.stat().st_size for e in entries) <= TEXT_BYTES_PER_TASK
            ):
                contents = {
                    f"file://{quote(e.path, safe='/=')}": Path(e).read_bytes()
                    for e in entries
                }
                rows = [
                    {"part": part, "file": file, "body": body}
                    for file, body in contents.items()
                ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    n_tasks = max(
        spark.sparkContext.defaultParallelism, len(parts) // FOLDERS_PER_BATCH
    )
    bodies = spark.range(len(parts), numPartitions=n_tasks).mapInArrow(
        read_parts, "part string, file string, body binary"
    )
    text = csv_text.strip_byte_order_mark(col("body").cast(TEXT))
    non_empty = bodies.filter(~text.eqNullSafe(""))
    lines = non_empty.select(
        "part", "file", posexplode_outer(split(text, "\n")).alias("number", "value")
    )
    return lines.select(
        "part", "file", lit(0).alias("split_start"), _line_text(), "number"
    )


def _line_text() -> Column:
    text = col("value")
    return (
        when(text.endswith("\r"), left(text, length(text) - 1))
        .otherwise(text)
        .alias("line")
    )


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each ``line`` without its line ending, along with its ``file`` and the start offset of its file split."""
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        _line_text(),
    )


def _build_csv_reader(
    spark: SparkSession, folder: str, feed: str, multi_line_end: str | None
) -> DataFrameReader:
    # The reader only distinguishes a quoted empty string from an empty field if nullValue never occurs in the data.
    reader = spark.read.options(
        header=True, escape='"', enforceSchema=False, nullValue=uuid.uuid4().hex
    )
    if not multi_line_end or all(field.dataType != TEXT for field in feed_schema(feed)):
        return reader
    quoted_lines = _read_lines(spark, [feed_path(folder, feed)]).filter(
        col("line").contains('"')
    )
    quote_counts = quoted_lines.groupBy("file").agg(
        F.sum(regexp_count("line", lit('"'))).alias("n_quotes")
    )
    if unclosed := quote_counts.filter(col("n_quotes") % 2 == 1).first():
        raise FeedError(
            f"{unclosed.file} has a quote that is never closed. Read the feed line by line instead."
        )
    # Set lineSep explicitly: with auto-detection, the reader would also convert CRLF to LF inside values.
    return reader.options(
        multiLine=True, lineSep=multi_line_end, unescapedQuoteHandling="RAISE_ERROR"
    )
