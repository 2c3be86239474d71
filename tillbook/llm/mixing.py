"""Weighted source interleaving with proportionate-fair (Pfair) scheduling, using only built-in DataFrame functions.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. The mixture is a sequence of slots
holding one block each. Block ``j`` (zero-based) of a source with weight ``w`` is released at slot ``floor(j / w)`` and
has its deadline at ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline. After
any ``t`` slots, each source's allocation differs from ``w * t`` by less than one slot (Baruah et al., 1996).

Weights are represented as integer ticket counts, so the schedule repeats with a period equal to the total ticket count.
Only one period is scheduled slot by slot; every block's slot is then derived from it arithmetically.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_repeat,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    greatest,
    length,
    lit,
    posexplode_outer,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillbook.llm.corpus import checkpoint_rows, text_or_empty
from tillbook.operators.joins import join_null_safe, get_shuffle_partitions

Weights = Mapping[str | None, float]

BLOCK_CHARS = 8192
TOTAL_TICKETS = 10_000
MAX_SOURCES = 2_000


def mix_sources(
    documents_df: DataFrame,
    weights: Weights | None = None,
    block_chars: int = BLOCK_CHARS,
    n_slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a mixture where each ``source`` contributes its target share of characters.

    ``weights`` need not sum to 1; they are normalised and rounded to multiples of 0.0001, with a minimum of 0.0001. They
    default to :func:`capped_size_weights`. The mixture has ``n_slots`` slots, by default as many as the weights allow
    before a source is exhausted. Sources are never oversampled, so one that does run out leaves its slots empty.

    Returns one row per input row, with the original row in the ``document`` struct and these columns:

    * ``doc_id``, ``source`` and ``n_chars``, the text length;
    * ``weight``, the source's share after rounding;
    * ``offset``, the document's character offset within its source, and ``block``, the block it starts in;
    * that block's ``release``, ``deadline`` and ``slot``. The mixture is ordered by slot, then offset;
    * ``selected``, whether the slot is within the mixture.

    Null is treated as a regular source. A source without a positive weight gets no slots and is not selected. A null or
    empty text counts as one character, and a long text can span multiple blocks. Duplicate rows are adjacent, and
    deadline ties are broken by source sort order. Empty input produces an empty result.
    """
    if block_chars < 1:
        raise ValueError("A block must hold at least one character.")
    offsets_df, source_sizes_df = _assign_source_offsets(documents_df, seed)
    if weights is not None:
        _validate_weights(weights)
        non_null_sources = [source for source in weights if source is not None]
        source_sizes_df = source_sizes_df.filter(
            col("source").isNull() | col("source").isin(non_null_sources)
        )
    n_blocks = {
        source: -(-n_chars // block_chars)
        for source, n_chars in source_sizes_df.limit(MAX_SOURCES + 1).collect()
    }
    if weights is None:
        weights = capped_size_weights(n_blocks)
        _validate_weights(weights)
    shares = _normalize_weights(weights)
    if n_slots is None:
        n_slots = min(
            (
                n_blocks[source] // share
                for source, share in shares.items()
                if source in n_blocks
            ),
            default=0,
        )

    tickets = {
        source: max(round(share * TOTAL_TICKETS), 1) for source, share in shares.items()
    }
    tickets_gcd = math.gcd(*tickets.values())
    tickets = {source: count // tickets_gcd for source, count in tickets.items()}
    period = lit(sum(tickets.values())).cast("bigint")
    schedule_df = broadcast(schedule_period(documents_df.sparkSession, tickets))

    block = _integer_divide(col("offset"), lit(block_chars))
    source_tickets = col("tickets")
    slot = _integer_divide(block, source_tickets) * period + get(
        "slots", (block % source_tickets).cast("int")
    )
    return join_null_safe(offsets_df, schedule_df, ["source"], "left").select(
        "doc_id",
        "source",
        "n_chars",
        coalesce(try_divide(source_tickets, period), lit(0.0)).alias("weight"),
        "offset",
        block.alias("block"),
        _release_slot(block, source_tickets, period).alias("release"),
        _deadline_slot(block, source_tickets, period).alias("deadline"),
        slot.alias("slot"),
        coalesce(slot < n_slots, lit(False)).alias("selected"),
        "document",
    )


def select_mixed_documents(
    documents_df: DataFrame,
    weights: Weights | None = None,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows selected by :func:`mix_sources` in mixture order, with all their original columns."""
    selected_df = mix_sources(documents_df, weights, block_chars).filter("selected")
    return (
        checkpoint_rows(selected_df.select("slot", "offset", "document"))
        .orderBy("slot", "offset")
        .select("document.*")
    )


def capped_size_weights(sizes: Mapping[str | None, int]) -> Weights:
    """Weight each source by its size, capped at the mean source size. Smaller sources are used in full."""
    return {
        source: min(size, math.ceil(sum(sizes.values()) / len(sizes)))
        for source, size in sizes.items()
    }


def schedule_period(
    spark: SparkSession, tickets: Mapping[str | None, int]
) -> DataFrame:
    """Schedule one period by earliest deadline first, returning each ``source`` with its ``tickets`` and ``slots``."""
    sources = sorted(tickets, key=lambda source: (source is not None, source))
    period = lit(sum(tickets.values())).cast("bigint")
    ticket_counts = lit([tickets[source] for source in sources]).cast("array<bigint>")

    def assign_slot(state: Column, slot: Column) -> Column:
        def get_deadline_if_released(block: Column, source_tickets: Column) -> Column:
            return when(
                _release_slot(block, source_tickets, period) <= slot,
                _deadline_slot(block, source_tickets, period),
            )

        def update_state(acc: Column, source_index: Column) -> Column:
            next_blocks = transform(
                acc["next_blocks"],
                lambda block, index: block + (index == source_index).cast("int"),
            )
            return struct(
                next_blocks.alias("next_blocks"),
                concat(acc["owners"], array(source_index)).alias("owners"),
            )

        deadlines = zip_with(
            state["next_blocks"], ticket_counts, get_deadline_if_released
        )
        earliest_index = array_position(deadlines, array_min(deadlines)) - 1
        # Aggregating over a one-element array binds the index to a lambda variable, so it is not recomputed for each source.
        return aggregate(array(earliest_index), state, update_state)

    initial_state = struct(array_repeat(lit(0), len(sources)), array())
    initial_state = initial_state.cast(
        "struct<next_blocks: array<bigint>, owners: array<bigint>>"
    )
    assignments = aggregate(sequence(lit(0), period - 1), initial_state, assign_slot)[
        "owners"
    ]
    slots_df = spark.range(1 if tickets else 0, numPartitions=1).select(
        posexplode_outer(assignments).alias("slot", "owner")
    )
    owner_index = col("owner").cast("int")
    return slots_df.groupBy(
        get(lit(sources).cast("array<string>"), owner_index).alias("source"),
        get(ticket_counts, owner_index).alias("tickets"),
    ).agg(sort_array(collect_list("slot")).alias("slots"))


def _assign_source_offsets(
    documents_df: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their ``offset`` within their source, and the total character count per source.

    Each source is range-bucketed by its sort hash (the ``stripe`` column). Running sums are computed within buckets and
    over bucket totals, so no task processes an entire source. The offsets do not depend on the number of buckets.
    """
    bucket_bits = (4 * get_shuffle_partitions(documents_df)).bit_length()
    hashed_df = documents_df.select(
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        length(text_or_empty()).cast("bigint").alias("n_chars"),
        xxhash64(lit(seed), "doc_id", text_or_empty()).alias("draw"),
        struct("*").alias("document"),
    )
    bucket_key = struct("source", shiftright("draw", 64 - bucket_bits).alias("number"))
    hashed_df = hashed_df.withColumns(
        {"size": greatest("n_chars", lit(1)), "stripe": bucket_key}
    )
    bucket_sizes_df = checkpoint_rows(
        hashed_df.groupBy("stripe").agg(F.sum("size").alias("size"))
    )
    bucket_offsets_df = bucket_sizes_df.select(
        "stripe", _exclusive_running_sum("stripe.source", "stripe.number").alias("base")
    )
    offsets_df = hashed_df.join(bucket_offsets_df, "stripe").withColumn(
        "offset", col("base") + _exclusive_running_sum("stripe", "draw")
    )
    return offsets_df, bucket_sizes_df.groupBy(
        col("stripe.source").alias("source")
    ).agg(F.sum("size"))


def _exclusive_running_sum(partition_col: str, order_col: str) -> Column:
    running_window = (
        Window.partitionBy(partition_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(running_window) - col("size")


def _validate_weights(weights: Weights) -> None:
    if len(weights) > MAX_SOURCES:
        raise ValueError(
            f"At most {MAX_SOURCES} sources can be mixed; group the small ones first."
        )
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")


def _normalize_weights(weights: Weights) -> dict[str | None, Fraction]:
    exact_weights = {
        source: Fraction(str(weight))
        for source, weight in weights.items()
        if weight > 0
    }
    total = sum(exact_weights.values())
    return {source: weight / total for source, weight in exact_weights.items()}


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _release_slot(block: Column, tickets: Column, period: Column) -> Column:
    return _integer_divide(block * period, tickets)


def _deadline_slot(block: Column, tickets: Column, period: Column) -> Column:
    return _integer_divide((block + 1) * period + tickets - 1, tickets)
