"""Pipeline that turns raw documents into a tokenised training mixture.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input schema. See the docstrings of the underlying operators for how they handle null and empty values,
duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.corpus import read_corpus, checkpoint_rows
from tillbook.llm.exact_dedup import drop_exact_duplicates
from tillbook.llm.jobs import encode_and_decode
from tillbook.llm.language import drop_rejected_languages
from tillbook.llm.mixing import select_mixed_documents
from tillbook.llm.near_dedup import drop_near_duplicates
from tillbook.sources.workspace import release


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or do not match any language in the corpus."""
    return drop_rejected_languages(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest ID."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near duplicates, keep the one with the smallest id."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources with weights capped at the mean source size, and drop unselected documents."""
    return select_mixed_documents(docs)


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count, and digests of the IDs and the decoded text."""
    return encode_and_decode(docs)


PIPELINE_STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        stage_output = checkpoint_rows(stage(spark, docs, sf_dir))
        release(docs)
        docs = stage_output
    return docs
