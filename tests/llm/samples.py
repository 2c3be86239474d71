"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row_key row document others repeat position word ids count size draw weight offset block slot selected score "
    "kept class node bucket spans toxic vector rank"
).split()

SYLLABLES = {
    "aa": "ka ki ku na ni mo to ra".split(),
    "bb": "sch ver ung ein lich keit pf ü".split(),
}


def generate_text(seed, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at the given positions with ``word``."""
    return " ".join(
        word if position in positions else original
        for position, original in enumerate(text.split())
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples and add conflicting columns."""
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, (*row, *("aa", "web")[len(row) - 2 :])))
        for row in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)).coalesce(
            2
        )
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and long texts, duplicate rows, and duplicate or extreme IDs."""
    return [
        (1001, None, "aa", "web"),
        (1002, "", None, None),
        (1003, " \n\t ", "bb", "web"),
        (1004, "123 !?", "aa", ""),
        (1005, "Ka", "aa", "web"),
        (1006, generate_text("long", 60_000), "aa", "books"),
        *[(1007, generate_text("twice", 60, "bb"), "bb", "web")] * 2,
        (1008, generate_text("same id", 50), "aa", None),
        (1008, generate_text("other text", 50), None, "web"),
        (None, generate_text("no id", 50), "aa", "web"),
        (None, generate_text("extreme", 50), "aa", "web"),
        (-(2**63), generate_text("extreme", 50), "aa", "web"),
        (2**63 - 1, generate_text("extreme", 50), "aa", "web"),
    ]
