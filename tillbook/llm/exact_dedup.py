"""Exact deduplication using content-defined chunking.

Texts are split at boundaries chosen by a rolling hash. Identical chunks share an id, verified by byte comparison, and
a text's manifest is the ordered list of its chunk ids. Two texts are equal if and only if their manifests are equal.
Chunks are bounded in size and shuffled once, after map-side deduplication; all later stages shuffle only ids.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillbook.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
)
from tillbook.llm.batches import Columns, binary_array, flatten_bytes, map_slices
from tillbook.llm.corpus import (
    ROW_KEY_SCHEMA,
    select_keyed_texts,
    checkpoint_rows,
    semi_join_on_row_key,
)
from tillbook.operators.joins import (
    with_join_hint,
    with_group_summary,
    explode_positions,
)
from tillbook.sources.workspace import release

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
    np.uint32
)
_GEAR_WINDOW = 32


@dataclass(frozen=True)
class Chunker:
    """Splits text where the Gear hash of the last 32 bytes is below a threshold, about once per ``spacing`` bytes."""

    min_bytes: int = 256
    spacing: int = 2048
    max_bytes: int = 16_384

    def __post_init__(self) -> None:
        if not _GEAR_WINDOW <= self.min_bytes <= self.max_bytes or self.spacing < 2:
            raise ValueError(
                f"Chunks need {_GEAR_WINDOW} <= min_bytes <= max_bytes and a spacing of at least 2."
            )

    def cut(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunk offsets for a buffer of concatenated texts, and the number of chunks per text.

        An empty text produces one empty chunk.
        """
        rolling_hashes = _GEAR_TABLE[data]
        for shift in (1, 2, 4, 8, 16):
            rolling_hashes[shift:] += rolling_hashes[:-shift] << np.uint32(shift)
        candidates = np.append(
            np.flatnonzero(rolling_hashes < (1 << 32) // self.spacing) + 1, len(data)
        )
        chunk_offsets, chunk_counts = [0], []
        for position, end in pairwise(offsets.tolist()):
            n_before = len(chunk_offsets)
            while end - position > self.min_bytes:
                next_boundary = int(
                    candidates[candidates.searchsorted(position + self.min_bytes)]
                )
                position = min(next_boundary, position + self.max_bytes)
                if position < end:
                    chunk_offsets.append(position)
            chunk_offsets.append(end)
            chunk_counts.append(len(chunk_offsets) - n_before)
        return np.array(chunk_offsets), np.array(chunk_counts)


def chunk_documents(documents: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return one row per chunk: the document's ``row_key`` and ``text_sha256``, 0-based ``position`` and ``content``."""

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_bytes(batch["text"])
        chunk_offsets, chunk_counts = chunker.cut(data, offsets)
        doc_keys = batch.select(["row_key", "text_sha256"]).take(
            lengths_to_segment_ids(chunk_counts)
        )
        return (
            *doc_keys.columns,
            concat_ranges(np.zeros_like(chunk_counts), chunk_counts),
            binary_array(data, chunk_offsets),
        )

    texts = select_keyed_texts(documents).withColumn("text_sha256", sha2("text", 256))
    return map_slices(
        texts,
        chunk_batch,
        f"{ROW_KEY_SCHEMA}, text_sha256 string, position int, content binary",
    )


def build_chunk_manifests(
    documents: DataFrame,
    chunker: Chunker = Chunker(),
    fingerprint: Callable[[str], Column] = xxhash64,
) -> DataFrame:
    """Return one row per ``row_key`` with its ``text_sha256``, chunk manifest (``recipe``) and row count (``n_rows``).

    A chunk id consists of a fingerprint and a variant, the chunk's rank among the distinct contents sharing that
    fingerprint. Hash collisions from a weak fingerprint therefore hurt performance but never merge different chunks.
    """
    chunks = chunk_documents(documents, chunker).withColumn(
        "fingerprint", fingerprint("content")
    )
    collisions = checkpoint_rows(
        chunks.groupBy("fingerprint")
        .agg(collect_set("content").alias("contents"))
        .filter(size("contents") > 1)
        .select(
            "fingerprint",
            posexplode(sort_array("contents")).alias("variant", "content"),
        )
    )
    manifest_entry = struct(
        "position", "fingerprint", coalesce("variant", lit(0)).alias("variant")
    )
    manifests = checkpoint_rows(
        chunks.join(with_join_hint(collisions), ["fingerprint", "content"], "left")
        .groupBy("row_key", "text_sha256")
        .agg(
            sort_array(collect_set(manifest_entry)).alias("recipe"),
            count_if(col("position") == 0).alias("n_rows"),
        )
    )
    release(collisions)
    return manifests


def exact_duplicates(
    documents: DataFrame,
    chunker: Chunker = Chunker(),
    fingerprint: Callable[[str], Column] = xxhash64,
) -> DataFrame:
    """Group documents with byte-identical ``text``.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id in its group), ``group_size``, ``kept``,
    ``text_sha256``, ``n_chunks`` and ``row_key``. Exactly one row per group is kept, even if that row is duplicated.
    Null text is treated as empty, and null ids sort lowest. Other columns are ignored, and empty input returns an
    empty result. Aggregation is sharded, so groups can be arbitrarily large.
    """
    # The minimum bitwise complement identifies the maximum id. Unlike negation, it cannot overflow.
    groups = with_group_summary(
        build_chunk_manifests(documents, chunker, fingerprint),
        ["recipe"],
        "row_key",
        sums={"group_size": col("n_rows")},
        minimums={"complement": bitwise_not("row_key.doc_id")},
    )
    exploded = explode_positions(
        groups.withColumn("n_chunks", size("recipe")).drop("recipe"),
        col("n_rows"),
        "repeat",
    )
    keep_id = bitwise_not("complement")
    return exploded.select(
        "row_key.doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        (keep_id.eqNullSafe(col("row_key.doc_id")) & (col("repeat") == 1)).alias(
            "kept"
        ),
        "text_sha256",
        "n_chunks",
        "row_key",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents, returning the rows marked ``kept`` by :func:`exact_duplicates` with all their columns."""
    return semi_join_on_row_key(documents, exact_duplicates(documents).filter("kept"))
