"""Test encoding, decoding and token files against the tokenizers library's output for whole texts."""

from collections import Counter
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import create_documents_df, make_edge_case_rows, generate_text
from tillbook.llm import bpe, pfor
from tillbook.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tillbook.llm.vocabulary import CachingEncoder, Vocabulary, resolve_tokenizer_path

# Synthetic fragments that exercise normalisation, contractions and special tokens at word boundaries.
FRAGMENTS = [
    *"aZs'.,!? \n\t\r\x00\x1c\x85\xa0<|1²İΣßé中🌿",
    *"\N{COMBINING ACUTE ACCENT}\N{DEVANAGARI LETTER QA}\N{GREEK QUESTION MARK}\N{ZERO WIDTH SPACE}",
    "'re",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]
ROWS = [
    *enumerate(separator.join(FRAGMENTS) for separator in FRAGMENTS),
    *((doc_id, generate_text(doc_id, 40) + ".") for doc_id in range(100, 130)),
    (200, "x" * 5000),
    *make_edge_case_rows(),
]


def encode_with_tokenizer(tokenizer, text) -> tuple[int, ...]:
    return tuple(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize(
    "limits",
    [(0, 1), (20_000, 1), (1 << 25, 1), (1 << 25, bpe.SAMPLE_FRACTION)],
    ids=["all rare", "some rare", "none rare", "missed by the sample"],
)
def test_bpe_encode_and_decode_match_reference_tokenizer(
    spark, vocabulary, tokenizer, limits
):
    actual = bpe.decode(
        bpe.encode(create_documents_df(spark, ROWS), vocabulary, *limits), vocabulary
    ).collect()
    encoded = [(row[0], encode_with_tokenizer(tokenizer, row[1])) for row in ROWS]
    expected = Counter(
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    )
    assert (
        Counter((row.doc_id, tuple(row.ids), row.decoded) for row in actual) == expected
    )


def test_rare_words_in_duplicate_rows_are_deduplicated_across_batches(
    spark, configure, vocabulary, tokenizer
):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "300"})
    rows = (
        [(1, generate_text(1, 30))] * 5
        + [(None, generate_text(1, 30))] * 3
        + [(1, generate_text(2, 30))]
    )
    actual = bpe.encode(
        create_documents_df(spark, rows), vocabulary, sample_share=0
    ).collect()
    expected = Counter(
        (doc_id, encode_with_tokenizer(tokenizer, text)) for doc_id, text in rows
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == expected


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    encoded_df = spark.createDataFrame(
        pa.table({"doc_id": [1, 2, 3], "ids": [[0, None, 10**6, 2], None, [-5]]})
    )
    assert sorted(bpe.decode(encoded_df, vocabulary).collect()) == [
        (1, [0, 2], "! #"),
        (2, [], ""),
        (3, [], ""),
    ]


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary.load(
            str(Path(resolve_tokenizer_path()).with_name("byte_bpe_50k.json"))
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_caching_encoder_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    encoder = CachingEncoder(vocabulary, max_words=3)
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts * 2))
        assert list(map(tuple, np.split(ids, offsets[1:-1]))) == [
            encode_with_tokenizer(tokenizer, text) for text in texts * 2
        ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1)),
    st.sampled_from([0.01, 0.9, 1]),
    st.integers(0, 300),
)
def test_pfor_round_trips_full_and_partial_ranges(values, percentile, start):
    ids = np.array(values * 29, np.uint32)
    segment = pfor.pack(ids, percentile)
    assert np.array_equal(pfor.unpack(segment), ids)
    assert np.array_equal(
        pfor.unpack(segment, start, start + 140), ids[start : start + 140]
    )


def test_pfor_stores_outlier_as_exception_without_increasing_bit_width():
    ids = 40_000 + np.arange(128) % 8
    ids[77] += 1000
    segment = pfor.pack(ids)
    assert pfor.HEADER.unpack_from(segment) == (b"PFOR", 128, 1, 1)
    assert np.frombuffer(
        segment, pfor.INDEX_ENTRY_DTYPE, 1, pfor.HEADER.size
    ).tolist() == [(40_000, 0, 0, 3)]
    assert (
        len(segment) == pfor.HEADER.size + pfor.INDEX_ENTRY_DTYPE.itemsize + 3 * 16 + 2
    )
    assert segment[-2:] == bytes([77, 1005 >> 3])


def test_token_files_store_tokens_in_doc_id_order(spark, vocabulary, tokenizer, output):
    write_token_files(
        create_documents_df(spark, ROWS[::-1]),
        output,
        vocabulary,
        end_id=1,
        text_bytes_per_segment=3000,
    )
    stored = sorted(
        read_token_files(spark, output).collect(), key=lambda row: row.start
    )
    expected = Counter(
        (row[0], (*encode_with_tokenizer(tokenizer, row[1]), 1)) for row in ROWS
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in stored) == expected
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(row[0] for row in ROWS if row[0] is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(len(row.ids) for row in stored[:-1]),
    ]
    assert spark.read.parquet(f"{output}/shards").count() > 1

    tokens = list(chain.from_iterable(row.ids for row in stored))
    for start, stop in [(130, 20_001), (len(tokens) - 3, len(tokens) + 9)]:
        chunks = sorted(read_token_range(spark, output, start, stop).collect())
        assert (
            chunks[0].start == start
            and list(chain.from_iterable(row.ids for row in chunks))
            == tokens[start:stop]
        )
