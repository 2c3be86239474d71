import pytest
from pyspark.sql.functions import col

from tests.llm.samples import create_documents_df, make_edge_case_rows, generate_text
from tillbook.llm.language import identify_languages

TRAINING_ROWS = [
    (doc_id, generate_text(doc_id, 20 + doc_id, lang), lang)
    for doc_id, lang in enumerate(["aa", "bb"] * 40)
]
MISLABELLED_ROWS = [
    (doc_id, generate_text(doc_id, 400), "bb") for doc_id in (90, 91, 92)
]
HELD_OUT_ROWS = [
    (2001, generate_text(1, 400), "bb"),
    (2002, generate_text(2, 3, "bb").upper(), "cc"),
    (2003, "Это совсем другой язык, которого модель не видела. " * 5, "cc"),
    (2004, generate_text(4, 5000, "bb"), None),
]


@pytest.fixture(scope="module")
def predictions(spark):
    docs = create_documents_df(
        spark, TRAINING_ROWS + MISLABELLED_ROWS + HELD_OUT_ROWS + make_edge_case_rows()
    )
    return identify_languages(
        docs, learn_from=col("doc_id") < 2000, max_sample=80
    ).collect()


def get_predictions(predictions, *doc_ids) -> list[tuple]:
    return [
        (row.lang_pred, row.rejected)
        for doc_id in doc_ids
        for row in predictions
        if row.doc_id == doc_id
    ]


def test_held_out_and_incorrect_labels_do_not_affect_predictions(predictions):
    assert get_predictions(predictions, 90, 2001, 2002, 2004) == [
        ("aa", False),
        ("aa", False),
        ("bb", False),
        ("bb", False),
    ]
    assert get_predictions(predictions, *range(80)) == [
        (lang, False) for *_, lang in TRAINING_ROWS
    ]


def test_unknown_language_is_rejected_but_still_gets_prediction(predictions):
    assert get_predictions(predictions, 2003) in ([("aa", True)], [("bb", True)])


def test_returns_one_prediction_per_edge_case_row(predictions):
    assert len(predictions) == len(
        TRAINING_ROWS + MISLABELLED_ROWS + HELD_OUT_ROWS + make_edge_case_rows()
    )
    assert get_predictions(predictions, 1001, 1002, 1003, 1004) == [("und", True)] * 4
    assert (
        get_predictions(predictions, 1005, 1006, 1008, None, 1007)
        == [("aa", False)] * 6 + [("bb", False)] * 2
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 <= row.score <= 1
        for row in predictions
    )


def test_rejects_only_texts_without_letters_when_labels_are_missing(spark):
    actual = (
        identify_languages(
            create_documents_df(spark, [(1, "word", None), (2, "42", "aa")])
        )
        .drop("row_key")
        .collect()
    )
    assert sorted(actual) == [(1, "und", 0, False), (2, "und", 0, True)]
