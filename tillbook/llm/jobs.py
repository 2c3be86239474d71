"""Jobs that run the operators on the tables in a data directory. Each takes a Spark session and the directory path.

The input tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding). When an operator returns texts or ids, its job reports their digests, so runs
can be compared without storing another copy of the corpus.
"""

import zlib
from collections.abc import Callable
from importlib import resources
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, octet_length, sha2, size

from tillbook.llm import bpe
from tillbook.llm.batches import Columns, flatten_lists, map_slices
from tillbook.llm.corpus import fold_number, read_corpus
from tillbook.llm.exact_dedup import exact_duplicates
from tillbook.llm.extraction import extract_main_text, fit_extractor
from tillbook.llm.language import identify_languages
from tillbook.llm.mixing import Weights, mix_sources
from tillbook.llm.near_dedup import near_duplicates
from tillbook.llm.repeats import remove_repeats
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.top_k import quantize, top_k_inner_products
from tillbook.llm.toxicity import fit_toxicity, score_toxicity
from tillbook.llm.vocabulary import Vocabulary
from tillbook.sources.workspace import create_scratch_folder


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the group's retained (largest) id."""
    return exact_duplicates(read_corpus(spark, data_dir, "documents")).drop(
        "n_chunks", "row_key"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. One fifth are ``held_out``, with their labels excluded from training."""
    documents_df = read_corpus(spark, data_dir, "documents")
    is_held_out = fold_number(5).eqNullSafe(0)
    model = fit_toxicity(
        documents_df, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(documents_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One quarter are ``held_out`` from training to measure accuracy."""
    is_held_out = fold_number(4).eqNullSafe(2)
    predictions_df = identify_languages(
        read_corpus(spark, data_dir, "documents"), learn_from=~is_held_out
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_and_decode(
        read_corpus(spark, data_dir, "documents"), tokenizer_file
    ).drop("ids")


def encode_and_decode(
    documents_df: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, SHA-256 digests of the decimal token ids and of the decoded text, and ``ids``."""
    vocabulary = Vocabulary.load(tokenizer_file)
    return bpe.decode(bpe.encode(documents_df, vocabulary), vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Report how much of each document is in duplicated passages, with a digest of the remaining text."""
    return remove_repeats(read_corpus(spark, data_dir, "documents"), min_bytes).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(
    spark: SparkSession, data_dir: str, weights: Weights | None = None
) -> DataFrame:
    """Return each document's position in the source mixture. Weights default to source sizes, capped at the mean."""
    return mix_sources(read_corpus(spark, data_dir, "documents"), weights).drop(
        "document"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    pages_df = read_corpus(spark, data_dir, "pages")
    return extract_main_text(pages_df, fit_extractor(pages_df))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates: five-word shingles, and a similarity of 0.8 or more."""
    return near_duplicates(read_corpus(spark, data_dir, "documents")).drop("row_key")


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write the documents to token files, then read them back to report each document's start offset, length and CRC-32."""
    output_dir = output or create_scratch_folder(spark, "tokens")
    write_token_files(
        read_corpus(spark, data_dir, "documents"),
        output_dir,
        Vocabulary.load(tokenizer_file),
        end_id,
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_slices(
        read_token_files(spark, output_dir), _checksums, schema, sized_by=["ids"]
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top ``k`` other embeddings by inner product for each embedding whose id is divisible by ``query_every``."""
    vectors_df = quantize(read_corpus(spark, data_dir, "embeddings"))
    return top_k_inner_products(
        vectors_df.filter(col("vec_id") % query_every == 0), vectors_df, k
    )


JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        exact_duplicate_groups,
        near_duplicate_classes,
        repeated_passages,
        language_predictions,
        toxicity_scores,
        page_main_texts,
        source_mixture,
        bpe_round_trip,
        token_file_index,
        nearest_embeddings,
    )
}


def equivalent_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB SQL equivalent of a job with default settings, or None if it cannot be expressed in SQL."""
    sql_file = resources.files(__package__) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _checksums(batch: pa.RecordBatch) -> Columns:
    token_ids, offsets = flatten_lists(batch["ids"])
    uint32_ids = token_ids.astype("<u4")
    checksums = [
        zlib.crc32(uint32_ids[start:end]) for start, end in pairwise(offsets.tolist())
    ]
    return batch["doc_id"], batch["start"], offsets[1:] - offsets[:-1], checksums
