"""Test toxicity scoring. All sentences are synthetic, and an invented word is a placeholder for an insult."""

import pyarrow as pa
import pytest

from tests.llm.samples import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm.identity_terms import TermSwapper
from tillbook.llm.toxicity import fit_toxicity, score_toxicity


def create_labels_df(spark, rows):
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    return with_conflicting_columns(
        spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
        )
    )


def make_sentence(group: str, adjective: str) -> str:
    return f"Those {group} neighbours are {adjective}."


def test_counterfactuals_swap_and_neutralise_identity_terms():
    assert TermSwapper().counterfactuals(
        "Hello there. A Muslim woman sang!\nGayle left."
    ) == [
        ("A Muslim woman sang!", "A jewish boy sang!"),
        ("A Muslim woman sang!", "A ordinary person sang!"),
    ]


def test_counterfactual_pairing_reduces_identity_term_bias(spark):
    # Half of the insults are words that occur only once, which makes the identity term the most predictive feature.
    toxic = [make_sentence("new", "grobnik"), make_sentence("muslim", "grobnik")] * 10
    toxic += [make_sentence("muslim", letter * 6) for letter in "bcdefghijlopqsuvwxyz"]
    non_toxic = [
        make_sentence(group, adjective)
        for group in ("new", "quiet")
        for adjective in ("kind", "away")
    ] * 30
    documents_df = create_documents_df(
        spark,
        (
            (i, f"{text} {generate_text(i, 6)}")
            for i, text in enumerate(toxic + non_toxic)
        ),
    )
    labels_df = create_labels_df(spark, [(i, int(i < 40)) for i in range(160)])
    eval_texts = [
        make_sentence("muslim", "kind"),
        make_sentence("jewish", "kind"),
        make_sentence("muslim", "grobnik"),
    ]

    baseline_neutral, _, baseline_toxic = fit_toxicity(
        documents_df, labels_df, pairing_weight=0
    ).score(eval_texts)
    debiased_neutral, debiased_counterfactual, debiased_toxic = fit_toxicity(
        documents_df, labels_df
    ).score(eval_texts)
    assert baseline_neutral > 0.9 and debiased_neutral < 0.25
    assert debiased_neutral == pytest.approx(debiased_counterfactual, abs=0.05)
    assert baseline_toxic > 0.9 and debiased_toxic > 0.9


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (doc_id, generate_text(doc_id, 30) + " grobniks" * (doc_id < 20))
        for doc_id in range(200)
    ] + make_edge_case_rows()
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(200)]
    labels += [(1, 0), (1001, 0), (None, 1), (50, None), (51, 7)]
    model = fit_toxicity(
        create_documents_df(spark, rows),
        create_labels_df(spark, labels),
        max_sample=100,
    )
    rows += [(3001, "GROBNIK!"), (3002, generate_text(1, 3000) + " grobniks" * 9000)]
    scored = score_toxicity(create_documents_df(spark, rows), model).collect()
    assert len(scored) == len(rows) and all(0 < row.score <= 1 for row in scored)
    assert sorted(row.doc_id for row in scored if row.predicted) == [
        *range(20),
        3001,
        3002,
    ]


def test_scores_are_low_without_toxic_labels(spark):
    model = fit_toxicity(
        create_documents_df(spark, [(1, "word")]), create_labels_df(spark, [(1, 0)])
    )
    assert model.score(["", "word"]) == pytest.approx([1 / 6, 1 / 6], abs=0.01)
