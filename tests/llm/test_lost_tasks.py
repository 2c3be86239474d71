"""Fault tolerance tests: tasks fail partway through and are retried, as happens when an executor is lost."""

import uuid

import pytest
from pyspark import TaskContext

from tests.comparison import assert_same_rows
from tests.llm.samples import create_documents_df, replace_words, generate_text
from tillbook.llm import bpe
from tillbook.llm.near_dedup import near_duplicates
from tillbook.llm.repeats import remove_repeats
from tillbook.llm.token_files import read_token_files, write_token_files


def stored_tokens(table, vocabulary, folder):
    path = f"{folder}/{uuid.uuid4().hex}"
    write_token_files(table, path, vocabulary, end_id=1)
    return read_token_files(table.sparkSession, path)


OPERATORS = {
    "near duplicates": lambda table, *_: near_duplicates(table),
    "repeats": lambda table, *_: remove_repeats(table),
    "encoding": lambda table, vocabulary, _: bpe.encode(
        table, vocabulary, max_broadcast_bytes=20_000
    ),
    "token files": stored_tokens,
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_task_retry_with_reordered_rows_returns_same_result(
    spark, vocabulary, tmp_path, operator
):
    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                (tmp_path / "died").touch()
                raise RuntimeError("on purpose")
            yield batch[::-1]

    table = create_documents_df(
        spark,
        [
            (doc_id, replace_words(generate_text(doc_id % 20, 120), doc_id // 30))
            for doc_id in range(50)
        ],
    )
    rows_after_retry = OPERATORS[operator](
        table.mapInArrow(fail_first_attempt, table.schema), vocabulary, tmp_path
    ).collect()
    assert (tmp_path / "died").exists()
    assert_same_rows(
        rows_after_retry, OPERATORS[operator](table, vocabulary, tmp_path).collect()
    )
