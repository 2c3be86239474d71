"""Near-duplicate detection with BagMinHash: LSH banding, exact similarity verification and connected components.

Two documents are a candidate pair if they share an LSH bucket, i.e. one band of their signatures matches. Every
candidate is resolved exactly, without materializing all pairs in a bucket:

1. Documents with identical bags of shingles are collapsed into one node.
2. Each node is verified against the smallest node in its buckets. This resolves most clusters, regardless of size.
3. Buckets that still span several clusters are split into tiles. Within a tile, parity bitmaps prune the pairs that
   cannot reach the threshold, and each node selects its top-k remaining partners from other clusters. These pairs are
   verified, and the step is repeated with a larger k until no tile truncates its candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_starts,
)
from tillbook.llm.bag_minhash import Bags, band_keys
from tillbook.llm.batches import (
    Columns,
    binary_array,
    flatten_bytes,
    list_array,
    map_batches,
    map_slices,
    to_python_strings,
    rebatch_by_group,
)
from tillbook.llm.components import component_roots
from tillbook.llm.corpus import (
    ROW_KEY_SCHEMA,
    join_with_hot_keys,
    select_keyed_texts,
    checkpoint_rows,
    semi_join_on_row_key,
)
from tillbook.operators.joins import (
    get_shuffle_partitions,
    union_all,
    with_group_summary,
    explode_positions,
)
from tillbook.sources.workspace import release

NODES_PER_BLOCK = 1024

_TILE_KEY_COLUMNS = ("bucket", "low", "high")
_PAIRS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates, and the bands by which they are found.

    A pair of similarity ``s`` shares no bucket with the chance ``(1 - s ** band_rows) ** n_bands``. With the defaults
    that is 5 in 100,000 at the threshold, and 4 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_rows: int = 5


def near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    nodes_per_block: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Cluster documents that are linked, directly or transitively, by high weighted Jaccard similarity.

    Weights are shingle counts over the full ``text``, lowercased and split on whitespace.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id in its cluster), ``class_size``, ``kept``
    and ``row_key``. Exactly one row per cluster is kept, and it has that id. A text with fewer words than a shingle
    matches only texts with the same words; null, empty and blank texts match each other. Duplicate rows count as
    separate members, and a null id is kept only if its cluster has no non-null id. Other columns are ignored, and
    empty input produces an empty result.
    """
    texts = select_keyed_texts(documents)
    sketches = checkpoint_rows(_compute_sketches(texts, config))
    nodes = checkpoint_rows(
        sketches.groupBy("digest")
        .agg(
            F.min("row_key").alias("row_key"),
            first("buckets").alias("buckets"),
            count("*").alias("n_copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    roots = _roots(nodes, texts, config, nodes_per_block)
    clusters = checkpoint_rows(
        _with_cluster_id(nodes, roots).select("digest", "class", "n_copies")
    )
    clustered_rows = join_with_hot_keys(
        sketches.drop("buckets"), clusters, "digest", "n_copies", col("row_key")
    )
    members = checkpoint_rows(
        clustered_rows.groupBy("row_key", "class").agg(count("*").alias("n_rows"))
    )
    release(sketches, nodes, roots, clusters)

    sort_key = struct(col("row_key.doc_id").isNull().alias("lacks_id"), "row_key")
    with_stats = with_group_summary(
        members,
        ["class"],
        "row_key",
        {"class_size": col("n_rows")},
        {"first": sort_key},
    )
    return explode_positions(with_stats, col("n_rows"), "repeat").select(
        "row_key.doc_id",
        col("first.row_key.doc_id").alias("class_id"),
        "class_size",
        ((col("row_key") == col("first.row_key")) & (col("repeat") == 1)).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` keeps, with all their original columns."""
    return semi_join_on_row_key(
        documents, near_duplicates(documents, config).filter("kept")
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        bags = Bags.of(to_python_strings(batch["text"]), config.shingle_words)
        keys = band_keys(
            bags.signatures(config.n_bands * config.band_rows), config.n_bands
        )
        buckets = list_array(keys.ravel(), np.arange(len(batch) + 1) * config.n_bands)
        return batch["row_key"], _rows_as_binary(bags.digests()), buckets

    return map_slices(
        texts, sketch_batch, f"{ROW_KEY_SCHEMA}, digest binary, buckets array<bigint>"
    )


def _roots(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig, nodes_per_block: int
) -> DataFrame:
    """Return the connected component ``root`` of each ``node`` that is not itself a root."""
    members = _find_shared_buckets(nodes)
    candidates = checkpoint_rows(_build_candidates(members, nodes, texts, config))
    leader_pairs = candidates.filter(col("leader") != col("node")).select(
        "node", col("leader").alias("other"), "text"
    )
    verified = [checkpoint_rows(_verify_pairs(leader_pairs, candidates, config))]
    roots = component_roots(verified[0].filter("is_link").select("node", "other"))

    max_partners, has_more = 2, True
    while has_more:
        unresolved = _find_unresolved_members(members, roots)
        release(members)
        members = unresolved
        candidate_pairs = checkpoint_rows(
            _generate_candidate_pairs(
                members, candidates, config.threshold, nodes_per_block, max_partners
            )
        )
        n_pairs, has_more = candidate_pairs.agg(count("*"), F.max("has_more")).first()
        if n_pairs:
            distinct_pairs = candidate_pairs.select("node", "other").distinct()
            unverified = distinct_pairs.join(
                union_all(verified), ["node", "other"], "left_anti"
            )
            with_text = unverified.join(candidates.select("node", "text"), "node")
            verified.append(
                checkpoint_rows(_verify_pairs(with_text, candidates, config))
            )
            merged_roots = component_roots(
                roots.union(verified[-1].filter("is_link").select("node", "other"))
            )
            release(roots)
            roots = merged_roots
        release(candidate_pairs)
        max_partners *= 8
    release(members, candidates, *verified)
    return roots


def _with_cluster_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        df.join(roots, "node", "left")
        .withColumn("class", coalesce("root", "node"))
        .drop("root")
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` in each multi-node ``bucket``, with the bucket's smallest node as ``leader``."""
    memberships = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = checkpoint_rows(
        memberships.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("n_nodes"))
        .filter(col("n_nodes") > 1)
    )
    members = checkpoint_rows(
        join_with_hot_keys(
            memberships, shared_buckets, "bucket", "n_nodes", col("node")
        )
    )
    release(shared_buckets)
    return members


def _build_candidates(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each ``node`` that shares a bucket, with its smallest ``leader``, ``text``, bag size and bitmap."""

    def summarize_bags(batch: pa.RecordBatch) -> Columns:
        bags = Bags.of(to_python_strings(batch["text"]), config.shingle_words)
        return (
            batch["node"],
            batch["leader"],
            batch["text"],
            bags.sizes,
            _rows_as_binary(bags.bitmaps()),
        )

    leaders = (
        members.groupBy("node")
        .agg(F.min("leader").alias("leader"))
        .join(nodes.select("node", "row_key"), "node")
    )
    candidate_texts = (
        texts.join(leaders, "row_key").drop("row_key").dropDuplicates(["node"])
    )
    return map_slices(
        candidate_texts,
        summarize_bags,
        "node bigint, leader bigint, text string, size bigint, bitmap binary",
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Flag the pairs whose exact similarity meets the threshold. ``pairs`` must include the ``text`` of ``node``."""

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        left, right = (
            Bags.of(to_python_strings(batch[name]), config.shingle_words)
            for name in ("text", "other_text")
        )
        overlap = left.overlaps(right)
        return (
            batch["node"],
            batch["other"],
            overlap / (left.sizes + right.sizes - overlap) >= config.threshold,
        )

    text_pairs = pairs.join(
        candidates.select(col("node").alias("other"), col("text").alias("other_text")),
        "other",
    )
    return map_slices(
        text_pairs,
        verify_batch,
        "node bigint, other bigint, is_link boolean",
        sized_by=["text", "other_text"],
    )


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span several clusters, with their cluster id in ``class``.

    ``core`` is the bucket's largest cluster and has ``n_core`` nodes; ``n_loose`` counts the non-core nodes.
    """
    clustered_members = checkpoint_rows(
        _with_cluster_id(members.select("bucket", "node"), roots)
    )
    mixed_buckets = checkpoint_rows(
        clustered_members.groupBy("bucket", "class")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("class", "count").alias("core"),
            F.max("count").alias("n_core"),
            F.sum("count").alias("n_nodes"),
        )
        .withColumn("n_loose", col("n_nodes") - col("n_core"))
        .filter(col("n_loose") > 0)
    )
    unresolved = checkpoint_rows(
        join_with_hot_keys(
            clustered_members, mixed_buckets, "bucket", "n_nodes", col("node")
        )
    )
    release(clustered_members, mixed_buckets)
    return unresolved


def _generate_candidate_pairs(
    members: DataFrame,
    candidates: DataFrame,
    threshold: float,
    nodes_per_block: int,
    max_partners: int,
) -> DataFrame:
    """Generate pairs to verify, larger node id first; ``has_more`` flags that a node's partner list was truncated.

    Each bucket is split into blocks, with non-core blocks numbered first. A tile pairs a non-core block with itself or
    with a later block. Core blocks already belong to one cluster, so they are not compared with each other.
    """

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tile_batch in rebatch_by_group(batches, _tile_starts):
            for nodes, partners, upper_bounds in _filter_pairs_by_bitmap(
                tile_batch, threshold
            ):
                yield _select_top_pairs(nodes, partners, upper_bounds, max_partners)

    n_non_core_blocks, n_core_blocks = (
        ceil(col(count_col) / nodes_per_block) for count_col in ("n_loose", "n_core")
    )
    is_non_core = col("class") != col("core")
    node_hash = xxhash64("node")
    block = when(is_non_core, pmod(node_hash, n_non_core_blocks)).otherwise(
        n_non_core_blocks + pmod(node_hash, n_core_blocks)
    )
    n_paired_blocks = n_non_core_blocks + when(is_non_core, n_core_blocks).otherwise(0)
    tiles = (
        members.join(candidates.select("node", "size", "bitmap"), "node")
        .withColumns(
            {"block": block, "met": explode(sequence(lit(0), n_paired_blocks - 1))}
        )
        .withColumns({"low": least("block", "met"), "high": greatest("block", "met")})
        .select(*_TILE_KEY_COLUMNS, "block", "node", "class", "size", "bitmap")
        .repartition(get_shuffle_partitions(members), *_TILE_KEY_COLUMNS)
        .sortWithinPartitions(*_TILE_KEY_COLUMNS, "block")
    )
    return map_batches(
        tiles, search_tiles, "node bigint, other bigint, has_more boolean"
    )


def _tile_starts(tiles: pa.RecordBatch) -> np.ndarray:
    return run_starts(*(tiles[name].to_numpy() for name in _TILE_KEY_COLUMNS))


def _filter_pairs_by_bitmap(
    tiles: pa.RecordBatch, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the cross-cluster node pairs that pass the bitmap filter, with an upper bound on their similarity.

    Each row in a tile's low block is compared with every row in its high block, or only with later rows if the two
    blocks are the same.
    """
    nodes, cluster_ids, sizes, blocks = (
        tiles[name].to_numpy() for name in ("node", "class", "size", "block")
    )
    bitmaps = flatten_bytes(tiles["bitmap"])[0].view(np.uint64).reshape(len(tiles), -1)
    is_low = blocks == tiles["low"].to_numpy()
    is_high = blocks == tiles["high"].to_numpy()
    starts = _tile_starts(tiles)
    tile_ids = lengths_to_segment_ids(np.diff(starts, append=len(tiles)))
    ends = np.append(starts[1:], len(tiles))[tile_ids]
    n_high = np.add.reduceat(is_high, starts, dtype=np.int64)[tile_ids]
    n_pairs = is_low * np.minimum(n_high, ends - np.arange(len(tiles)) - 1)
    for rows in np.split(
        np.arange(len(tiles)),
        run_starts(lengths_to_offsets(n_pairs)[:-1] // _PAIRS_PER_BATCH)[1:],
    ):
        left = np.repeat(rows, n_pairs[rows])
        right = concat_ranges(ends[rows] - n_pairs[rows], n_pairs[rows])
        is_cross_cluster = cluster_ids[left] != cluster_ids[right]
        left = left[is_cross_cluster]
        right = right[is_cross_cluster]
        hamming_distance = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        min_difference = np.maximum(
            hamming_distance, np.abs(sizes[left] - sizes[right])
        )
        total_size = sizes[left] + sizes[right]
        upper_bounds = (total_size - min_difference) / (total_size + min_difference)
        is_candidate = upper_bounds >= threshold
        yield nodes[left[is_candidate]], nodes[right[is_candidate]], upper_bounds[
            is_candidate
        ]


def _select_top_pairs(
    nodes: np.ndarray, partners: np.ndarray, upper_bounds: np.ndarray, max_partners: int
) -> Columns:
    order = np.lexsort((-upper_bounds, nodes))
    group_starts = run_starts(nodes[order])
    n_candidates = np.diff(group_starts, append=len(order))
    n_selected = np.minimum(n_candidates, max_partners)
    pairs = np.stack([nodes, partners])[
        :, order[concat_ranges(group_starts, n_selected)]
    ]
    return (
        pairs.max(axis=0),
        pairs.min(axis=0),
        np.repeat(n_candidates > n_selected, n_selected),
    )


def _rows_as_binary(matrix: np.ndarray) -> pa.Array:
    return binary_array(matrix, np.arange(len(matrix) + 1) * matrix[0].nbytes)
