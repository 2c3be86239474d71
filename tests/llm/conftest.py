import pytest
from tokenizers import Tokenizer

from tillbook.llm.vocabulary import Vocabulary, resolve_tokenizer_path


@pytest.fixture(autouse=True)
def two_tasks_per_shuffle(configure):
    """Use two shuffle partitions, since per-task Python UDF startup dominates the runtime on small tables."""
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer():
    """Return the Hugging Face tokenizer used as the reference implementation."""
    return Tokenizer.from_file(resolve_tokenizer_path())
