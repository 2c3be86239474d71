import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tests.comparison import assert_same_rows
from tests.llm.samples import (
    create_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tillbook.llm.exact_dedup import Chunker, exact_duplicates


def chunk_texts(*texts: str) -> list[bytes]:
    data = "".join(texts).encode()
    boundaries, _ = Chunker().cut(
        np.frombuffer(data, np.uint8), np.cumsum([0, *map(len, texts)])
    )
    return [data[start:end] for start, end in zip(boundaries, boundaries[1:])]


def expected_exact_duplicates(rows) -> list[tuple]:
    ids_by_text, expected = defaultdict(list), []
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return expected


def test_chunk_boundaries_are_content_defined():
    text = generate_text(1, 20_000)
    chunks = chunk_texts(text)
    assert len(chunks) > 30 and b"".join(chunks) == text.encode()
    assert chunk_texts("neighbour", text)[1:] == chunks
    assert len(set(chunks) - set(chunk_texts("an insertion " + text))) <= 2


def test_text_without_boundaries_is_split_at_max_chunk_size():
    assert [len(chunk) for chunk in chunk_texts("a" * 40_000, "")] == [
        16_384,
        16_384,
        7_232,
        0,
    ]


@pytest.mark.parametrize(
    "fingerprint",
    [xxhash64, lambda column: xxhash64(column) % 2],
    ids=["usual", "colliding"],
)
def test_duplicate_groups_match_grouping_by_full_text(spark, fingerprint):
    text = generate_text(2, 3000)
    block = "a" * 16_384
    other_block = "b" * 16_384
    variants = [
        text,
        text,
        text + " ",
        text.upper(),
        replace_words(text, 2999),
        block + other_block,
        other_block + block,
    ]
    rows = [
        *enumerate([*variants, block, block * 2, "é", "e\N{COMBINING ACUTE ACCENT}"]),
        *make_edge_case_rows(),
    ]
    result_df = exact_duplicates(
        create_documents_df(spark, rows), fingerprint=fingerprint
    ).drop("n_chunks", "row_key")
    assert_same_rows(result_df.collect(), expected_exact_duplicates(rows))
