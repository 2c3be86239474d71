"""Exact substring deduplication of a corpus using a depth-limited suffix sort.

Suffixes are sorted on their first ``min_bytes`` bytes only. The groups that are still tied at that depth are exactly
the duplicate windows. The sort runs in most-significant-digit passes:

1. The leading digit of a suffix is its anchor, a hash selected from its window. Adjacent suffixes usually share an
   anchor, so this pass operates on runs of suffixes and shuffles no text. Runs whose anchor occurs once are dropped.
2. The remaining runs are joined to their text chunks and partitioned by anchor, and later passes sort the raw bytes.
   Hashes therefore only determine where a suffix is sorted, never whether it is a duplicate.
3. An anchor with too many suffixes for one task is sorted in shards. One representative per group in each shard is
   then repartitioned by a hash of its full window for a second sort, which finds duplicates across shards.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, pmod, struct, xxhash64

from tillbook.llm.arrays import (
    SpanHasher,
    lengths_to_offsets,
    is_run_start,
    lengths_to_segment_ids,
    concat_ranges,
    run_starts,
)
from tillbook.llm.batches import (
    Columns,
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    map_batches,
    map_slices,
    rebatch_by_group,
)
from tillbook.llm.corpus import (
    ROW_KEY_SCHEMA,
    join_with_hot_keys,
    select_keyed_texts,
    checkpoint_rows,
)
from tillbook.llm.suffix_sort import anchor_runs, sort_suffixes
from tillbook.sources.workspace import release

MIN_BYTES_LIMIT = 1 << 16
SUFFIXES_PER_SHARD = 1 << 19

# Each row from the first sort is either a duplicate span (begin, end) or input to the second (bucket, piece, suffixes).
_SHARD_RESULT_SCHEMA = f"{ROW_KEY_SCHEMA}, begin int, end int, bucket bigint, piece binary, suffixes array<int>"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    suffixes_per_shard: int = SUFFIXES_PER_SHARD,
) -> DataFrame:
    """Remove every byte covered by a window of ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, even if they overlap or are in the same document. Windows never span documents.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as ``begin`` and
    ``end`` offsets) and ``kept``, the remaining bytes. ``kept`` is binary because a span may end mid-character.
    Null text is treated as empty, and text shorter than a window is unchanged. Duplicate rows count as separate
    occurrences. Ids may be null. Other columns are ignored, and empty input produces an empty result.
    """
    texts = select_keyed_texts(documents)
    spans = find_repeated_spans(texts, min_bytes, suffixes_per_shard)
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<begin: int, end: int>>, kept binary"
    return map_slices(texts.join(spans, "row_key", "left"), _remove_spans, schema)


def find_repeated_spans(
    texts: DataFrame, min_bytes: int, suffixes_per_shard: int
) -> DataFrame:
    """Return the duplicate ``spans`` for each ``row_key`` that has any. Spans may overlap."""
    if not 1 <= min_bytes <= MIN_BYTES_LIMIT:
        raise ValueError(f"min_bytes must be between 1 and {MIN_BYTES_LIMIT}.")
    candidate_runs = _find_shared_anchor_runs(texts, min_bytes, suffixes_per_shard)
    chunks = map_slices(
        texts.join(candidate_runs, "row_key"),
        partial(_fetch_pieces, depth=min_bytes),
        f"{ROW_KEY_SCHEMA}, begin int, anchor bigint, n_shards bigint, piece binary",
    )
    shard = pmod(xxhash64("row_key", "begin"), "n_shards")
    sharded = _repartition_by_bucket(
        chunks.withColumn("bucket", col("anchor").bitwiseXOR(shard))
    )
    shard_results = checkpoint_rows(
        map_batches(
            sharded, partial(_sort_shards, depth=min_bytes), _SHARD_RESULT_SCHEMA
        )
    )

    resharded = _repartition_by_bucket(shard_results.filter(col("bucket").isNotNull()))
    cross_shard_spans = map_batches(
        resharded,
        partial(_sort_across_shards, depth=min_bytes),
        f"{ROW_KEY_SCHEMA}, begin int, end int",
    )
    all_spans = (
        shard_results.filter(col("bucket").isNull())
        .select(cross_shard_spans.columns)
        .union(cross_shard_spans)
    )
    spans = checkpoint_rows(
        all_spans.groupBy("row_key").agg(
            collect_set(struct("begin", "end")).alias("spans")
        )
    )
    release(candidate_runs, shard_results)
    return spans


def _find_shared_anchor_runs(
    texts: DataFrame, depth: int, suffixes_per_shard: int
) -> DataFrame:
    """Return the suffix ``runs`` whose anchor occurs at more than one position, grouped by ``row_key``."""

    def find_runs(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_bytes(batch["text"])
        starts, lengths, anchors, n_occurrences = anchor_runs(
            data, offsets, depth, anchor_bytes=max(depth // 3, 1)
        )
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        return (
            batch["row_key"].take(row_indices),
            starts - offsets[row_indices],
            lengths,
            anchors,
            n_occurrences,
        )

    runs = checkpoint_rows(
        map_slices(
            texts,
            find_runs,
            f"{ROW_KEY_SCHEMA}, begin int, length int, anchor bigint, n_places int",
        )
    )
    shared_anchors = checkpoint_rows(
        runs.groupBy("anchor")
        .agg(
            F.sum("n_places").alias("n_places"),
            ceil(F.sum("length") / suffixes_per_shard).alias("n_shards"),
        )
        .filter(col("n_places") > 1)
        .drop("n_places")
    )
    run_struct = struct("begin", "length", "anchor", "n_shards")
    matched_runs = join_with_hot_keys(
        runs, shared_anchors, "anchor", "n_shards", struct("row_key", "begin")
    )
    candidate_runs = checkpoint_rows(
        matched_runs.groupBy("row_key").agg(collect_set(run_struct).alias("runs"))
    )
    release(runs, shared_anchors)
    return candidate_runs


def _fetch_pieces(batch: pa.RecordBatch, depth: int) -> Columns:
    """Return one row per run, with the text chunk (``piece``) that covers the windows of all its suffixes."""
    data, offsets = flatten_bytes(batch["text"])
    runs = batch["runs"].flatten()
    row_indices = lengths_to_segment_ids(pc.list_value_length(batch["runs"]).to_numpy())
    begins = runs.field("begin").to_numpy()
    sizes = runs.field("length").to_numpy() + depth - 1
    chunks = binary_array(
        data[concat_ranges(offsets[row_indices] + begins, sizes)],
        lengths_to_offsets(sizes),
    )
    return (
        batch["row_key"].take(row_indices),
        begins,
        runs.field("anchor"),
        runs.field("n_shards"),
        chunks,
    )


def _repartition_by_bucket(chunks: DataFrame) -> DataFrame:
    return chunks.repartition("bucket").sortWithinPartitions("bucket")


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], target_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete buckets, sized to roughly fit the CPU cache."""
    for batch in rebatch_by_group(
        batches, lambda rows: run_starts(rows["bucket"].to_numpy())
    ):
        bucket_starts = run_starts(batch["bucket"].to_numpy())
        slice_starts = bucket_starts[
            run_starts(flatten_bytes(batch["piece"])[1][bucket_starts] // target_bytes)
        ]
        for start, length in zip(
            slice_starts, np.diff(slice_starts, append=len(batch))
        ):
            yield batch.slice(start, length)


def _sort_shards(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[Columns]:
    """Sort the suffixes of each distinct chunk once, and emit its duplicate spans for every row with that chunk."""
    for batch in _rebatch_by_bucket(batches):
        encoded = batch["piece"].dictionary_encode()
        row_to_chunk = encoded.indices.to_numpy()
        data, offsets = flatten_bytes(encoded.dictionary)
        n_suffixes = np.diff(offsets) - depth + 1
        starts = concat_ranges(offsets[:-1], n_suffixes)
        chunk_ids = lengths_to_segment_ids(n_suffixes)
        is_tied, is_representative = _flag_duplicate_suffixes(data, starts, depth)

        is_duplicate = is_tied | (np.bincount(row_to_chunk) > 1)[chunk_ids]
        span_chunk_ids, begins, ends = _merge_windows(
            chunk_ids[is_duplicate], starts[is_duplicate], offsets, depth
        )
        n_spans = np.bincount(span_chunk_ids, minlength=len(n_suffixes))
        span_indices = concat_ranges(
            lengths_to_offsets(n_spans)[row_to_chunk], n_spans[row_to_chunk]
        )
        document_spans = _to_document_spans(
            batch,
            lengths_to_segment_ids(n_spans[row_to_chunk]),
            begins[span_indices],
            ends[span_indices],
        )
        yield *document_spans, *[pa.nulls(len(span_indices))] * 3

        chunk_rows = batch.take(np.unique(row_to_chunk, return_index=True)[1])
        needs_reshard = (
            is_representative & (chunk_rows["n_shards"].to_numpy() > 1)[chunk_ids]
        )
        if needs_reshard.any():
            window_hashes = SpanHasher(data).of(
                starts[needs_reshard], starts[needs_reshard] + depth
            )
            yield _reshard_suffixes(
                chunk_rows,
                chunk_ids[needs_reshard],
                (starts - offsets[chunk_ids])[needs_reshard],
                window_hashes,
            )


def _reshard_suffixes(
    chunk_rows: pa.RecordBatch,
    chunk_ids: np.ndarray,
    suffixes: np.ndarray,
    window_hashes: np.ndarray,
) -> Columns:
    """Reassign suffixes to the shards of their anchor by window hash."""
    shards = (window_hashes >> np.uint64(1)).view(np.int64) % chunk_rows[
        "n_shards"
    ].to_numpy()[chunk_ids]
    order = np.lexsort((shards, chunk_ids))
    group_starts = run_starts(chunk_ids[order], shards[order])
    rows = chunk_rows.take(chunk_ids[order][group_starts])
    buckets = rows["anchor"].to_numpy() ^ shards[order][group_starts]
    suffix_lists = list_array(suffixes[order], np.append(group_starts, len(order)))
    return (
        rows["row_key"],
        rows["begin"],
        pa.nulls(len(rows)),
        buckets,
        rows["piece"],
        suffix_lists,
    )


def _sort_across_shards(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[Columns]:
    for batch in _rebatch_by_bucket(batches):
        data, offsets = flatten_bytes(batch["piece"])
        suffixes, list_offsets = flatten_lists(batch["suffixes"])
        chunk_ids = lengths_to_segment_ids(np.diff(list_offsets))
        starts = offsets[chunk_ids] + suffixes
        is_tied, _ = _flag_duplicate_suffixes(data, starts, depth)
        yield _to_document_spans(
            batch, *_merge_windows(chunk_ids[is_tied], starts[is_tied], offsets, depth)
        )


def _flag_duplicate_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each suffix ties with another, and whether it is the first in its group."""
    order, is_group_start = sort_suffixes(data, starts, depth)
    is_tied, is_representative = np.empty((2, len(starts)), bool)
    is_tied[order] = ~(is_group_start & np.append(is_group_start[1:], True))
    is_representative[order] = is_group_start
    return is_tied, is_representative


def _merge_windows(
    chunk_ids: np.ndarray, starts: np.ndarray, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted windows into spans, returning each span's chunk id and its begin and end offsets in that chunk."""
    is_span_start = is_run_start(chunk_ids)
    is_span_start[1:] |= np.diff(starts) > depth
    span_chunk_ids = chunk_ids[is_span_start]
    return (
        span_chunk_ids,
        starts[is_span_start] - offsets[span_chunk_ids],
        starts[np.roll(is_span_start, -1)] + depth - offsets[span_chunk_ids],
    )


def _to_document_spans(
    batch: pa.RecordBatch, row_indices: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> Columns:
    chunk_offsets = batch["begin"].to_numpy()[row_indices]
    return (
        batch["row_key"].take(row_indices),
        chunk_offsets + begins,
        chunk_offsets + ends,
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    spans = batch["spans"].flatten()
    row_indices = lengths_to_segment_ids(
        pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
    )
    begins, ends = (
        offsets[row_indices] + spans.field(name).to_numpy() for name in ("begin", "end")
    )
    order = np.argsort(begins)
    begins = begins[order]
    ends = np.maximum.accumulate(ends[order])
    is_span_start = is_run_start(row_indices)
    is_span_start[1:] |= begins[1:] > ends[:-1]
    row_indices, begins, ends = (
        row_indices[is_span_start],
        begins[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )

    keep_mask = np.ones(len(data), bool)
    for begin, end in zip(begins.tolist(), ends.tolist()):
        keep_mask[begin:end] = False
    span_offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(batch)))
    merged_spans = pa.StructArray.from_arrays(
        [begins - offsets[row_indices], ends - offsets[row_indices]], ["begin", "end"]
    )
    remaining_bytes = binary_array(
        data[keep_mask], offsets - lengths_to_offsets(ends - begins)[span_offsets]
    )
    return (
        batch["row_key"].field("doc_id"),
        np.diff(offsets),
        list_array(merged_spans, span_offsets),
        remaining_bytes,
    )
