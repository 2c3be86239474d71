"""Tests for the jobs and the pipeline on sample data, empty tables and edge-case rows."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows, physical_plan
from tests.llm.samples import (
    create_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tillbook.llm import jobs
from tillbook.llm.__main__ import main
from tillbook.llm.corpus import checkpoint_rows

TABLES = ("documents", "embeddings", "labels", "pages")
JOBS = jobs.JOBS.values()


def read_column_by_doc_id(data_dir: str, table: str, column: str) -> dict:
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_empty_result(spark, sample_data, tmp_path, job):
    for name in TABLES:
        schema = pq.read_schema(f"{sample_data(0.001)}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    result_df = job(spark, str(tmp_path))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        physical_plan(result_df),
    )
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "job",
    [job for job in JOBS if jobs.equivalent_sql(job)],
    ids=lambda job: job.__name__,
)
def test_job_matches_equivalent_sql(spark, sample_data, job):
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{sample_data(0.01)}/{name}.parquet'"
        )
    result_df = job(spark, sample_data(0.01))
    expected = connection.sql(jobs.equivalent_sql(job))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def test_language_accuracy_on_held_out_set(spark, sample_data):
    languages = read_column_by_doc_id(sample_data(0.01), "documents", "lang")
    held_out = [
        row
        for row in jobs.language_predictions(spark, sample_data(0.01)).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in languages if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id] and not row.rejected
                for row in held_out
            ]
        )
        > 0.98
    )


def test_toxicity_precision_and_recall_on_held_out_set(spark, sample_data):
    labels = read_column_by_doc_id(sample_data(0.01), "labels", "toxic")
    held_out = [
        row
        for row in jobs.toxicity_scores(spark, sample_data(0.01)).collect()
        if row.held_out
    ]
    assert all(zlib.crc32(b"%d" % row.doc_id) % 5 == 0 for row in held_out)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in held_out
    )
    assert confusion_matrix[1, 1] >= 4 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )


def test_bpe_digests_and_token_file_index_match_reference_tokenizer(
    spark, sample_data, tokenizer
):
    expected_round_trips = []
    expected_index = []
    offset = 0
    for doc_id, text in sorted(
        read_column_by_doc_id(sample_data(0.001), "documents", "text").items()
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected_round_trips.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
        expected_index.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        offset += len(ids) + 1
    assert_same_rows(
        jobs.bpe_round_trip(spark, sample_data(0.001)).collect(), expected_round_trips
    )
    assert_same_rows(
        jobs.token_file_index(spark, sample_data(0.001)).collect(), expected_index
    )


def test_repeated_passages_reports_byte_and_span_counts(spark, tmp_path):
    first = "é" + generate_text(1, 40)
    second = generate_text(2, 40)
    rows = [(1, f"<{first}|{second}>"), (2, second + first), (3, None)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    n_repeated_bytes = len(first + second) + 1
    expected = [
        (1, n_repeated_bytes + 3, n_repeated_bytes, 2, sha256("<|>")),
        (2, n_repeated_bytes, n_repeated_bytes, 1, sha256("")),
        (3, 0, 0, 0, sha256("")),
    ]
    assert_same_rows(jobs.repeated_passages(spark, str(tmp_path)).collect(), expected)


def test_each_pipeline_stage_drops_expected_documents(spark, tokenizer):
    clean_rows = [
        (doc_id, generate_text(doc_id, 300), "aa", "web") for doc_id in range(20)
    ]
    injected_rows = [
        (30, clean_rows[0][1]),
        (31, replace_words(clean_rows[1][1], 100)),
        (32, "Совсем другой язык. " * 20, None),
    ]
    dominant_source_rows = [
        (doc_id, generate_text(doc_id, 3000), "aa", "books")
        for doc_id in range(100, 130)
    ]
    input_df = create_documents_df(
        spark, clean_rows + injected_rows + dominant_source_rows + make_edge_case_rows()
    )
    docs, dropped = checkpoint_rows(input_df), {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage_output = checkpoint_rows(stage(spark, docs, "unused"))
        assert stage_output.dtypes == input_df.dtypes
        ids_before, ids_after = (
            Counter(row.doc_id for row in df.select("doc_id").collect())
            for df in (docs, stage_output)
        )
        assert ids_after <= ids_before
        docs, dropped[name] = stage_output, ids_before - ids_after

    assert dropped["language_id"] == Counter([32, 1001, 1002, 1003, 1004])
    assert dropped["exact_dedup"] == Counter([0, 1007, None, -(2**63)])
    assert dropped["near_dedup"] == Counter([31])
    assert dropped["source_mixing"] and set(dropped["source_mixing"]) <= {
        *range(100, 130),
        1006,
    }
    encoded_df = corpus_pipeline.bpe_encoding(spark, docs, "unused").select(
        "doc_id", "ids"
    )
    expected = [
        (row.doc_id, tokenizer.encode(row.text, add_special_tokens=False).ids)
        for row in docs.collect()
    ]
    assert_same_rows(encoded_df.collect(), expected)


def test_cli_forwards_options_to_job(spark, sample_data, output):
    main(
        [
            "source_mixture",
            "--data",
            sample_data(0.001),
            "--target",
            output,
            "--weights",
            "src1=3,src2=1",
        ]
    )
    weights_df = (
        spark.read.parquet(f"{output}/source_mixture")
        .filter("weight > 0")
        .select("source", "weight")
    )
    assert_same_rows(weights_df.distinct().collect(), [("src1", 0.75), ("src2", 0.25)])
