import math
from collections import Counter
from fractions import Fraction

import pytest

from tests.comparison import physical_plan
from tests.llm.samples import create_documents_df, make_edge_case_rows
from tillbook.llm.mixing import (
    capped_size_weights,
    mix_sources,
    select_mixed_documents,
    schedule_period,
)


def earliest_deadline_first(tickets: dict[str, int], n_slots: int) -> list[str]:
    weights = {
        source: Fraction(count, sum(tickets.values()))
        for source, count in sorted(tickets.items())
    }
    slot_counts, schedule = Counter(), []
    for slot in range(n_slots):
        eligible_sources = [
            source
            for source, weight in weights.items()
            if math.floor(slot_counts[source] / weight) <= slot
        ]
        schedule.append(
            min(
                eligible_sources,
                key=lambda source: math.ceil(
                    (slot_counts[source] + 1) / weights[source]
                ),
            )
        )
        slot_counts[schedule[-1]] += 1
        assert all(
            abs(slot_counts[source] - weight * (slot + 1)) < 1
            for source, weight in weights.items()
        )
    return schedule


@pytest.mark.parametrize(
    "tickets",
    [{"a": 1}, {"a": 50, **dict.fromkeys("bcdefghijk", 3)}, {"a": 7, "b": 13, "c": 29}],
)
def test_schedule_period_matches_earliest_deadline_first(spark, tickets):
    schedule = sorted(
        (slot, row.source)
        for row in schedule_period(spark, tickets).collect()
        for slot in row.slots
    )
    assert [source for _, source in schedule] == earliest_deadline_first(
        tickets, sum(tickets.values())
    )


def test_mixture_follows_schedule_until_source_is_exhausted(spark):
    sources = ["hot"] * 300 + ["rare"] * 12 + ["usual"] * 40 + ["unwanted"] * 5
    docs = create_documents_df(
        spark,
        [(doc_id, "x" * 10, "aa", source) for doc_id, source in enumerate(sources)],
    )
    mixed_df = select_mixed_documents(
        docs, {"hot": 0.5, "rare": 0.2, "usual": 0.3}, block_chars=10
    )
    assert mixed_df.columns == docs.columns
    assert [row.source for row in mixed_df.collect()] == earliest_deadline_first(
        {"hot": 5, "rare": 2, "usual": 3}, 60
    )


def test_edge_case_rows_get_contiguous_offsets_regardless_of_partition_count(
    spark, configure
):
    rows = make_edge_case_rows() + [
        (doc_id, "x" * doc_id, "aa", "web") for doc_id in range(200)
    ]
    scheduled_df = mix_sources(create_documents_df(spark, rows), block_chars=500).drop(
        "document"
    )
    actual = scheduled_df.collect()
    assert not any(
        node in physical_plan(scheduled_df) for node in ("Python", "Pandas", "Arrow")
    )
    assert len(actual) == len(rows) and all(
        row.release <= row.slot < row.deadline for row in actual
    )
    for source in ("web", "books", "", None):
        spans = sorted(
            (row.offset, max(row.n_chars, 1)) for row in actual if row.source == source
        )
        assert [offset for offset, _ in spans] == [
            0,
            *(offset + size for offset, size in spans[:-1]),
        ]
    assert len({row.slot for row in actual}) == len(
        {(row.source, row.block) for row in actual}
    )

    configure({"spark.sql.shuffle.partitions": "9"})
    assert Counter(
        mix_sources(create_documents_df(spark, rows), block_chars=500)
        .drop("document")
        .collect()
    ) == Counter(actual)


def test_weights_are_capped_at_mean_source_size():
    assert capped_size_weights({"hot": 90, "usual": 29, None: 1}) == {
        "hot": 40,
        "usual": 29,
        None: 1,
    }


@pytest.mark.parametrize("weight", [-1, math.nan, math.inf])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError, match="finite"):
        mix_sources(create_documents_df(spark, []), {"web": weight})
