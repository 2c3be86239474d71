"""Byte-pair encoding (BPE) and decoding, implemented as joins against word and token lookup tables.

Spark splits texts into words, each distinct word is encoded once, and its token ids are joined back by position. The
word table grows with the corpus, so the join is split in two. The most frequent words are broadcast, up to a size
limit; they cover almost all of the text and every hot key. Only occurrences of the remaining words are shuffled. Word
frequencies are estimated from a sample, which only affects which of the two joins handles a word.

A broadcast join keeps each document's rows contiguous and ordered, so they can be reassembled without a shuffle.
"""

from collections.abc import Iterator
from copy import copy
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    lit,
    log,
    octet_length,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    when,
    xxhash64,
)

from tillbook.llm.arrays import lengths_to_offsets, concat_ranges, run_starts
from tillbook.llm.batches import (
    SLICE_BYTES,
    Columns,
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    map_batches,
    map_slices,
    slice_batches,
    to_python_strings,
    rebatch_by_group,
)
from tillbook.llm.corpus import checkpoint_rows, text_or_empty
from tillbook.llm.vocabulary import Vocabulary, split_words
from tillbook.sources.workspace import release

MAX_BROADCAST_BYTES = 48 * 1024 * 1024
SAMPLE_FRACTION = 1 / 8

# Per-row memory overhead of a broadcast table, excluding the word and its token ids.
_ROW_OVERHEAD = 80
# Marks an unresolved rare word in a document's token ids, and terminates each word's ids in the replacement list.
_PLACEHOLDER_ID = -1
# Sending a row to Python costs far more than a lookup, so several consecutive positions are packed into each row.
_POSITIONS_PER_ROW = 12
_ROWS_PER_GATHER = 10_000
# Document key. Spark sorts numeric columns much faster than structs, and unlike ids the hashes are never null.
_KEY_COLUMNS = ["text_hash", "id_hash"]
_KEY_SCHEMA = "text_hash bigint, id_hash bigint"


def build_word_table(word_counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``codes`` column to a DataFrame of distinct ``word`` values and their ``count``.

    Codes are the word's token ids plus one, packed as binary using the smallest unsigned type that fits. Spark
    transfers and concatenates binary values much more cheaply than arrays.
    """
    broadcast_vocab = word_counts.sparkSession.sparkContext.broadcast(vocabulary)
    code_type = _code_dtype(vocabulary)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Use a task-local copy so the tokenizer is freed when the task ends. Broadcast values stay cached in the worker.
        local_vocab = copy(broadcast_vocab.value)
        for batch in slice_batches(batches, ["word"], SLICE_BYTES):
            ids, offsets = flatten_lists(
                local_vocab.encode_words(to_python_strings(batch["word"]))
            )
            codes = binary_array(
                (ids - _PLACEHOLDER_ID).astype(code_type), offsets * code_type.itemsize
            )
            yield batch["word"], batch["count"], codes

    return map_batches(
        word_counts, encode_words, "word string, count bigint, codes binary"
    )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    sample_share: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, matching the tokenizer on the full ``text`` with no special tokens added.

    The most frequent words in a ``sample_share`` fraction of the rows are broadcast, up to ``max_broadcast_bytes``.
    Neither setting changes the result.

    Returns one row per input row, including duplicate rows and null document ids. Null or empty text produces no
    tokens. Other columns are ignored, and empty input returns an empty result.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    texts = texts.withColumns(
        {"text_hash": xxhash64("text"), "id_hash": xxhash64("doc_id")}
    )
    frequent_words = broadcast(
        _build_frequent_word_table(
            texts.sample(float(sample_share), seed=0), vocabulary, max_broadcast_bytes
        )
    )
    rare_codes = _encode_rare_words(texts, frequent_words, vocabulary)

    chunks, lookups = _join_by_position(
        texts.select("doc_id", *_KEY_COLUMNS, split_words("text").alias("items")),
        frequent_words,
    )
    code_cols = [
        coalesce(codes, when(word.isNotNull(), _placeholder_code(vocabulary)), lit(b""))
        for word, codes in lookups
    ]
    chunk_codes = chunks.select(
        "position", "doc_id", *_KEY_COLUMNS, concat(*code_cols).alias("codes")
    )
    partial_codes = map_batches(
        chunk_codes,
        _gather_partial_codes,
        f"doc_id bigint, {_KEY_SCHEMA}, draft binary",
    )
    joined = partial_codes.join(rare_codes.hint("merge"), _KEY_COLUMNS, "left").drop(
        *_KEY_COLUMNS
    )
    fill_placeholders = partial(_fill_placeholders, code_type=_code_dtype(vocabulary))
    return map_slices(
        joined,
        fill_placeholders,
        "doc_id bigint, ids array<int>",
        sized_by=["draft", "filling"],
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` to text, matching the tokenizer with special tokens retained.

    Returns ``doc_id``, ``ids`` and ``decoded``, one row per input row. Only tokenizers without a decoder are supported;
    these join tokens with a single space. Null and unknown token ids are dropped, and a null array is treated as empty.
    """
    if vocabulary.has_decoder:
        raise ValueError(
            "This tokenizer has a decoder of its own, which a join of ids to pieces does not reproduce."
        )
    pieces = broadcast(encoded.sparkSession.createDataFrame(vocabulary.pieces))
    id_arrays = encoded.select(
        col("doc_id").cast("bigint"), coalesce("ids", array()).alias("items")
    )
    chunks, lookups = _join_by_position(id_arrays, pieces)
    ids = array(*[when(piece.isNotNull(), token_id) for token_id, piece in lookups])
    piece_cols = [piece for _, piece in lookups]
    text = when(coalesce(*piece_cols).isNotNull(), concat_ws(" ", *piece_cols))
    decoded_chunks = chunks.select(
        "position", "doc_id", ids.alias("ids"), text.alias("text")
    )
    return map_batches(
        decoded_chunks, _gather_texts, "doc_id bigint, ids array<int>, decoded string"
    )


def _code_dtype(vocabulary: Vocabulary) -> np.dtype:
    return np.min_scalar_type(pc.max(vocabulary.pieces["id"]).as_py() - _PLACEHOLDER_ID)


def _placeholder_code(vocabulary: Vocabulary) -> Column:
    return lit(bytes(_code_dtype(vocabulary).itemsize))


def _build_frequent_word_table(
    texts: DataFrame, vocabulary: Vocabulary, max_bytes: int
) -> DataFrame:
    """Build a checkpointed lookup table of the most frequent words, with a measured size of at most ``max_bytes``."""
    word_counts = checkpoint_rows(
        texts.select(explode(split_words("text")).alias("word")).groupBy("word").count()
    )
    word_bytes = _ROW_OVERHEAD + 2 * octet_length("word").cast("bigint")
    candidates = word_counts.filter(
        col("count") >= _min_count_within_budget(word_counts, word_bytes, max_bytes)
    )
    encoded = checkpoint_rows(build_word_table(candidates, vocabulary))
    min_count = _min_count_within_budget(
        encoded, word_bytes + octet_length("codes"), max_bytes
    )
    frequent_words = checkpoint_rows(
        encoded.filter(col("count") >= min_count).drop("count")
    )
    release(word_counts, encoded)
    return frequent_words


def _encode_rare_words(
    texts: DataFrame, frequent_words: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return one checkpointed row per document containing rare words, with their codes in order in ``filling``."""
    words = texts.select(
        *_KEY_COLUMNS, posexplode(split_words("text")).alias("position", "word")
    )
    rare_words = checkpoint_rows(words.join(frequent_words, "word", "left_anti"))
    word_table = checkpoint_rows(
        build_word_table(rare_words.groupBy("word").count(), vocabulary)
    )
    terminated_codes = concat("codes", _placeholder_code(vocabulary)).alias("codes")
    # Checkpoint to free the join's shuffle files before the repartition writes its own.
    encoded = checkpoint_rows(
        rare_words.join(word_table.hint("merge"), "word").select(
            *_KEY_COLUMNS, "position", terminated_codes
        )
    )
    release(rare_words, word_table)
    ordered = encoded.repartition(*_KEY_COLUMNS).sortWithinPartitions(
        *_KEY_COLUMNS, "position"
    )
    rare_codes = checkpoint_rows(
        map_batches(ordered, _gather_rare_word_codes, f"{_KEY_SCHEMA}, filling binary")
    )
    release(encoded)
    return rare_codes


def _min_count_within_budget(
    word_counts: DataFrame, row_bytes: Column, max_bytes: int
) -> float:
    """Return the lowest count threshold, in 10% steps, at which all qualifying words fit within ``max_bytes``."""
    bucket = floor(log(1.1, "count")).alias("step")
    histogram = (
        word_counts.groupBy(bucket)
        .agg(F.min("count").alias("lowest"), F.sum(row_bytes).alias("n_bytes"))
        .collect()
    )
    histogram.sort(key=lambda row: -row.step)
    cumulative_bytes = accumulate(row.n_bytes for row in histogram)
    return min(
        (
            row.lowest
            for row, total in zip(histogram, cumulative_bytes)
            if total <= max_bytes
        ),
        default=float("inf"),
    )


def _join_by_position(
    df: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, list[tuple[Column, Column]]]:
    """Left join each element of the ``items`` array to a broadcast key-value table.

    Each row is exploded into one or more fixed-size chunks indexed by ``position``, the last padded with nulls. Returns
    the joined DataFrame and a (key, value) column pair for each slot in a chunk. Unmatched keys have a null value.
    """
    slots = range(_POSITIONS_PER_ROW)
    items = col("items")
    starts = sequence(
        lit(0), greatest(size(items) - 1, lit(0)), lit(_POSITIONS_PER_ROW)
    )
    joined = df.select("*", posexplode_outer(starts).alias("position", "start"))
    joined = joined.withColumns(
        {f"key_{slot}": get(items, col("start") + slot) for slot in slots}
    ).drop("items")
    for slot in slots:
        joined = joined.join(
            lookup_df.toDF(f"key_{slot}", f"value_{slot}"), f"key_{slot}", "left"
        )
    return joined, [(col(f"key_{slot}"), col(f"value_{slot}")) for slot in slots]


def _rebatch_by_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete documents, each with the row offsets of its document boundaries."""

    def find_doc_starts(batch: pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(batch["position"].to_numpy() == 0)

    for batch in rebatch_by_group(batches, find_doc_starts, _ROWS_PER_GATHER):
        doc_offsets = np.append(find_doc_starts(batch), len(batch))
        if not np.array_equal(
            batch["position"].to_numpy(),
            concat_ranges(np.zeros(len(doc_offsets) - 1, int), np.diff(doc_offsets)),
        ):
            raise RuntimeError(
                "The rows of a document did not stay in order; the join must be a broadcast join."
            )
        yield batch, doc_offsets


def _gather_partial_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Concatenate and compress each document's codes, including the placeholders for rare words."""
    for batch, doc_offsets in _rebatch_by_document(batches):
        yield *batch.select(["doc_id", *_KEY_COLUMNS]).take(
            doc_offsets[:-1]
        ).columns, _compress_codes(batch["codes"], doc_offsets)


def _gather_rare_word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Concatenate and compress each document's rare-word codes, deduplicating positions from duplicate input rows."""

    def find_group_starts(batch: pa.RecordBatch, *extra_keys: str) -> np.ndarray:
        return run_starts(
            *(batch[name].to_numpy() for name in (*_KEY_COLUMNS, *extra_keys))
        )

    def deduplicate(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.take(find_group_starts(batch, "position"))

    for batch in map(
        deduplicate,
        rebatch_by_group(
            map(deduplicate, batches), find_group_starts, _ROWS_PER_GATHER
        ),
    ):
        doc_offsets = np.append(find_group_starts(batch), len(batch))
        yield *batch.select(_KEY_COLUMNS).take(
            doc_offsets[:-1]
        ).columns, _compress_codes(batch["codes"], doc_offsets)


def _compress_codes(codes: pa.Array, doc_offsets: np.ndarray) -> list[bytes]:
    """Compress each document's codes into a single value to reduce the size of the upcoming shuffle."""
    compressor = zstandard.ZstdCompressor(level=1)
    data, byte_offsets = flatten_bytes(codes)
    return [
        compressor.compress(data[start:end].tobytes())
        for start, end in pairwise(byte_offsets[doc_offsets].tolist())
    ]


def _decompress_ids(
    compressed: pa.Array, code_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress codes into a flat array of token ids and the offsets of each input value."""
    decompressed = list(
        map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist())
    )
    ids = (
        np.frombuffer(b"".join(decompressed), code_type).astype(np.int32)
        + _PLACEHOLDER_ID
    )
    return ids, lengths_to_offsets(
        [len(codes) // code_type.itemsize for codes in decompressed]
    )


def _fill_placeholders(batch: pa.RecordBatch, code_type: np.dtype) -> Columns:
    partial_ids, doc_offsets = _decompress_ids(batch["draft"], code_type)
    rare_ids, _ = _decompress_ids(batch["filling"].drop_null(), code_type)
    token_counts = np.ones(len(partial_ids), np.int64)
    token_counts[partial_ids == _PLACEHOLDER_ID] = (
        np.diff(np.flatnonzero(rare_ids == _PLACEHOLDER_ID), prepend=-1) - 1
    )
    ids = np.repeat(partial_ids, token_counts)
    ids[ids == _PLACEHOLDER_ID] = rare_ids[rare_ids != _PLACEHOLDER_ID]
    return batch["doc_id"], list_array(
        ids, lengths_to_offsets(token_counts)[doc_offsets]
    )


def _gather_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch, doc_offsets in _rebatch_by_document(batches):
        ids = _drop_null_elements(
            batch["ids"].flatten(), doc_offsets * _POSITIONS_PER_ROW
        )
        texts = _drop_null_elements(batch["text"].cast(pa.string()), doc_offsets)
        yield batch["doc_id"].take(doc_offsets[:-1]), ids, pc.binary_join(texts, " ")


def _drop_null_elements(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets, dropping null elements."""
    null_indices = pc.indices_nonzero(values.is_null()).to_numpy().view(np.int64)
    return list_array(
        values.drop_null(), offsets - np.searchsorted(null_indices, offsets)
    )
