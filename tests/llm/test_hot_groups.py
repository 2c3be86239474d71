"""Data skew tests: a source, duplicate group or passage covering a third of the corpus must not go to a single task."""

import pytest

from tests.llm.samples import create_documents_df, generate_text
from tests.test_hot_keys import max_shuffle_rows_per_task
from tillbook.llm import bpe
from tillbook.llm.corpus import checkpoint_rows
from tillbook.llm.exact_dedup import exact_duplicates
from tillbook.llm.mixing import mix_sources
from tillbook.llm.near_dedup import SimilarityConfig, near_duplicates
from tillbook.llm.repeats import remove_repeats

N_ROWS = 3000

OPERATORS = {
    "exact duplicates": lambda docs, _: exact_duplicates(docs),
    "near duplicates": lambda docs, _: near_duplicates(
        docs, SimilarityConfig(n_bands=2)
    ),
    "mixing": lambda docs, _: mix_sources(docs),
    "repeats": lambda docs, _: remove_repeats(
        docs, min_bytes=90, suffixes_per_shard=50
    ),
    "encoding": bpe.encode,
}


@pytest.fixture(scope="module")
def hot_corpus(spark):
    seeds = [doc_id * (doc_id % 3 > 0) for doc_id in range(N_ROWS)]
    rows = [
        (doc_id, generate_text(seed, 30)[:90], "aa", f"source {seed % 30}")
        for doc_id, seed in enumerate(seeds)
    ]
    return checkpoint_rows(create_documents_df(spark, rows).repartition(4))


@pytest.mark.parametrize("operator", OPERATORS)
def test_hot_key_does_not_cause_shuffle_skew(
    spark, configure, hot_corpus, vocabulary, operator
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        }
    )
    assert (
        max_shuffle_rows_per_task(
            spark, lambda: OPERATORS[operator](hot_corpus, vocabulary).collect()
        )
        < N_ROWS / 4
    )
