import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    create_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tillbook.llm.repeats import remove_repeats
from tillbook.llm.suffix_sort import anchor_runs, sort_suffixes

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"aaaaaaaaa"]), max_size=80
).map(b"".join)


def brute_force_remove_repeats(rows, depth: int) -> Counter:
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    window_counts = Counter(
        text[pos : pos + depth]
        for _, text in texts
        for pos in range(len(text) - depth + 1)
    )
    results = Counter()
    for doc_id, text in texts:
        repeat_mask = bytearray(len(text))
        for pos in range(len(text) - depth + 1):
            if window_counts[text[pos : pos + depth]] > 1:
                repeat_mask[pos : pos + depth] = b"x" * depth
        deduplicated = bytes(
            byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
        )
        results[
            doc_id,
            len(text),
            tuple(match.span() for match in re.finditer(b"x+", repeat_mask)),
            deduplicated,
        ] += 1
    return results


def run_remove_repeats(spark, rows, **kwargs) -> Counter:
    results = remove_repeats(create_documents_df(spark, rows), **kwargs).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 20))
def test_suffixes_are_sorted_and_grouped_by_prefix(data, depth):
    starts = np.arange(max(len(data) - depth + 1, 0))
    order, is_group_start = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    windows = [data[start : start + depth] for start in starts[order]]
    assert sorted(order) == list(starts) and windows == sorted(windows)
    assert list(is_group_start) == [
        i == 0 or window != windows[i - 1] for i, window in enumerate(windows)
    ]


@settings(deadline=None, database=None)
@given(st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=3), st.integers(3, 20))
def test_duplicate_windows_share_a_repeated_anchor(texts, depth):
    data = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    runs = list(
        zip(*anchor_runs(np.frombuffer(data, np.uint8), offsets, depth, depth // 3))
    )
    counts = Counter(
        (data[pos : pos + depth], key)
        for start, n, key, _ in runs
        for pos in range(start, start + n)
    )
    assert counts.total() == sum(max(len(text) - depth + 1, 0) for text in texts)
    assert len(counts) == len({window for window, _ in counts})
    for (_, anchor), count in counts.items():
        assert (
            count == 1
            or sum(n_occurrences for _, _, key, n_occurrences in runs if key == anchor)
            > 1
        )


@pytest.mark.parametrize(
    "suffixes_per_shard", [1 << 19, 40], ids=["whole buckets", "sharded buckets"]
)
def test_remove_repeats_matches_brute_force(spark, suffixes_per_shard):
    passage = generate_text("passage", 80, "bb")
    base_text = generate_text("near", 300)
    at_limit = generate_text("at", 60)[:200]
    below_limit = generate_text("below", 60)[:199]
    texts = [
        *(
            f"{generate_text(seed, seed)} {passage} {generate_text(-seed - 0.5, 40)}"
            for seed in range(25)
        ),
        *(
            f"{delimiter}{substring}{delimiter}"
            for delimiter in "<>"
            for substring in (at_limit, below_limit)
        ),
        base_text,
        replace_words(base_text, 50, 60, 200),
        "|".join([generate_text("within", 60)] * 2),
        "x" * 200,
        "y" * 201,
        "🌿" * 50 + "🌾",
        "abc" * 30_000,
        generate_text("across", 90)[:150],
        generate_text("across", 90)[150:300],
        generate_text("across", 90),
        generate_text("long", 60_000)[65_400:65_900],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert run_remove_repeats(
        spark, rows, suffixes_per_shard=suffixes_per_shard
    ) == brute_force_remove_repeats(rows, 200)


def test_removes_dense_repeats_with_short_window(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(150))))
        for doc_id in range(40)
    ]
    assert run_remove_repeats(
        spark, rows, min_bytes=15, suffixes_per_shard=30
    ) == brute_force_remove_repeats(rows, 15)
