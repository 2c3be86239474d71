"""Connected components and PageRank on undirected graphs, represented as one row ``(a, b)`` per edge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillbook.operators.joins import get_shuffle_partitions
from tillbook.sources.workspace import cached, materialize, release

EDGES_PER_SHARD = 100_000
CHECKPOINT_INTERVAL = 5
ENDPOINT_COLUMNS = ("node", "neighbour")


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as ``node`` and ``neighbour``, preserving its other columns."""
    directions = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select("*", inline(array(*directions))).drop("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the id of its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration maps every node
    to the node with the smallest hash among itself and its neighbours. The graph shrinks by a constant
    factor regardless of topology, so even a long chain converges in a logarithmic number of iterations.
    """
    mappings = []
    remaining = edges.select("a", "b")
    while not mappings or not remaining.isEmpty():
        candidates = [
            struct(
                xxhash64(lit(len(mappings)), name).alias("hash"), col(name).alias("id")
            )
            for name in ENDPOINT_COLUMNS
        ]
        representative = F.min(least(*candidates))["id"].alias("into")
        mapping = materialize(
            symmetrise_edges(remaining).groupBy("node").agg(representative)
        )
        mappings.append(mapping)
        contracted = materialize(
            remaining.join(mapping.toDF("a", "into_a"), "a")
            .join(mapping.toDF("b", "into_b"), "b")
            .filter(col("into_a") != col("into_b"))
            .select(
                least("into_a", "into_b").alias("a"),
                greatest("into_a", "into_b").alias("b"),
            )
            .distinct()
        )
        release(remaining)
        remaining = contracted
    release(remaining)

    labels = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(labels.withColumnRenamed("node", "into"), "into", "left")
        labels = joined.select("node", coalesce("component", "into").alias("component"))
    return labels


def page_rank(
    edges: DataFrame,
    steps: int,
    damping: float = 0.85,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` and its ``strength``, the total ``weight`` of its edges.

    Edges are partitioned once and cached, so each iteration shuffles only scores. The edges of a hub
    (a high-degree node) are sharded, and its score is replicated to each shard. Without hubs, aggregated
    scores are co-partitioned with the edges, which saves one of the two shuffles per iteration.
    """
    directed_edges = symmetrise_edges(edges)
    nodes = materialize(
        directed_edges.groupBy("node").agg(
            F.sum("weight").alias("strength"),
            ceil(count("*") / edges_per_shard).alias("n_shards"),
        )
    )
    n_nodes, has_hubs = nodes.agg(
        greatest(count("*"), lit(1)), F.max("n_shards") > 1
    ).first()
    join_keys = ["sender", "shard"] if has_hubs else ["sender"]
    transitions = (
        directed_edges.join(nodes, "node")
        .select(
            col("node").alias("sender"),
            pmod(xxhash64("neighbour"), "n_shards").alias("shard"),
            col("neighbour").alias("node"),
            (col("weight") / col("strength")).alias("share"),
        )
        .join(nodes.drop("strength"), "node")
    )
    new_score = (1 - damping) / n_nodes + damping * F.sum(col("score") * col("share"))
    scores = last_checkpoint = nodes.withColumn("score", lit(1 / n_nodes))
    with cached(
        transitions.repartition(get_shuffle_partitions(transitions), *join_keys)
    ) as cached_transitions:
        for step in range(1, steps + 1):
            shard = explode(sequence(lit(0), col("n_shards") - 1)).alias("shard")
            sender_scores = scores.select(col("node").alias("sender"), shard, "score")
            contributions = cached_transitions.join(
                sender_scores.hint("shuffle_hash"), join_keys
            )
            scores = contributions.groupBy("node").agg(
                F.max("n_shards").alias("n_shards"), new_score.alias("score")
            )
            if step % CHECKPOINT_INTERVAL == 0 or step == steps:
                scores = materialize(scores)
                release(last_checkpoint)
                last_checkpoint = scores
    return nodes.join(scores.select("node", "score"), "node").drop("n_shards")
