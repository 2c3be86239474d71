"""Store a corpus as a single stream of token ids, compressed as patched frame-of-reference (PFOR) blocks.

A token directory contains two datasets:

* ``segments`` holds the stream. Each segment is a binary value in the :mod:`tillbook.llm.pfor` format, stored with
  the ids and lengths of the whole documents it contains and its offset within its shard. A shard is one task's output.
* ``shards`` holds each shard's start offset in the stream. It is written last, so a directory without it is incomplete.

Both are stored as Parquet, with Parquet compression disabled for the segments. Spark's commit protocol therefore
applies on any file system, and a failed task leaves no partial output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit, when, xxhash64

from tillbook.llm import pfor
from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.batches import Columns, list_array, map_batches, slice_batches
from tillbook.llm.corpus import text_or_empty
from tillbook.llm.vocabulary import CachingEncoder, Vocabulary

SEGMENTS_SCHEMA = "shard int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, segment binary"
SHARDS_SCHEMA = "shard int, shard_start bigint"

TEXT_BYTES_PER_SEGMENT = 4 << 20

# By default Parquet checks page and row group sizes only every 100 rows, which is too seldom for rows this large.
_FILE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    documents: DataFrame,
    token_dir: str,
    vocabulary: Vocabulary,
    end_id: int,
    percentile: float = 0.9,
    text_bytes_per_segment: int = TEXT_BYTES_PER_SEGMENT,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids to a new directory in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null ``doc_id`` values sort first, ties are broken by text hash, and
    duplicate rows are kept. Other columns are ignored. Empty input produces a directory that reads back as empty.
    """
    if not 0 < percentile <= 1:
        raise ValueError("The percentile must be above 0 and at most 1.")
    spark = documents.sparkSession
    encoder = spark.sparkContext.broadcast(CachingEncoder(vocabulary))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in slice_batches(batches, ["text"], text_bytes_per_segment):
            ids, doc_offsets = encoder.value.encode(batch["text"])
            terminated_ids = np.insert(ids, doc_offsets[1:], end_id)
            doc_metadata = (
                list_array(values, np.array([0, len(batch)]))
                for values in (batch["doc_id"], np.diff(doc_offsets) + 1)
            )
            yield [shard], [offset], [len(terminated_ids)], *doc_metadata, [
                pfor.pack(terminated_ids, percentile)
            ]
            offset += len(terminated_ids)

    sort_keys = [col("doc_id"), xxhash64("text")]
    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    segments = map_batches(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        encode_shard,
        SEGMENTS_SCHEMA,
    )
    segments.write.options(**_FILE_OPTIONS).parquet(f"{token_dir}/segments")

    shard_sizes = (
        _read(spark, token_dir, "segments", SEGMENTS_SCHEMA)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    # An unpartitioned window is safe here because there is only one row per write task.
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{token_dir}/shards"
    )


def read_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its stream offset) and ``ids``, including the end id."""

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, doc_ids, lengths, segment in zip(*batch.columns):
                doc_offsets = lengths_to_offsets(lengths.values.to_numpy())
                yield doc_ids.values, start.as_py() + doc_offsets[:-1], list_array(
                    pfor.unpack(segment.as_py()), doc_offsets
                )

    segments = _read_segments_with_offsets(spark, token_dir).select(
        "start", "doc_ids", "lengths", "segment"
    )
    return map_batches(
        segments, decode_documents, "doc_id bigint, start bigint, ids array<int>"
    )


def read_token_range(
    spark: SparkSession, token_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the stream range ``[start, stop)``, returning one row of ``start`` and ``ids`` per overlapping segment.

    Shard and segment offsets prune the data that is read, and the block index limits which blocks are decoded.
    """

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for segment_start, segment in zip(
                batch["start"].to_pylist(), batch["segment"]
            ):
                ids = pfor.unpack(
                    segment.as_py(), max(start - segment_start, 0), stop - segment_start
                )
                yield [max(start, segment_start)], list_array(
                    ids, np.array([0, len(ids)])
                )

    shards = _read(spark, token_dir, "shards", SHARDS_SCHEMA).filter(
        col("shard_start") < stop
    )
    first_shard, last_shard = shards.agg(
        F.max(when(col("shard_start") <= start, col("shard"))), F.max("shard")
    ).first()
    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    segments = _read_segments_with_offsets(spark, token_dir).filter(
        col("shard").between(first_shard or 0, last_shard or 0) & overlaps
    )
    return map_batches(
        segments.select("start", "segment"),
        decode_range,
        "start bigint, ids array<int>",
    )


def _read_segments_with_offsets(spark: SparkSession, token_dir: str) -> DataFrame:
    shards = broadcast(_read(spark, token_dir, "shards", SHARDS_SCHEMA))
    segments = _read(spark, token_dir, "segments", SEGMENTS_SCHEMA).join(
        shards, "shard"
    )
    return segments.withColumn("start", col("shard_start") + col("offset"))


def _read(spark: SparkSession, token_dir: str, dataset: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{token_dir}/{dataset}")
