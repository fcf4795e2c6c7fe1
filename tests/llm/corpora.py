"""Synthetic corpora and shared helpers for the LLM tests."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.frames import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Names that collide with the operators' output and temporary columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "size taken epoch shard slot rank row key group slice spans redacted kept n_words token_ids given digest "
    "_salt _host _key _found _identity _ids _place _epoch _frequent _template a.b `odd`"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a single line of random alphabetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghilmnorstuvw", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).repartition(3)


def make_documents_from_texts(spark, texts, source: str = "web") -> DataFrame:
    return documents(
        spark, [(doc_id, text, source) for doc_id, text in enumerate(texts)]
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, ties, duplicate rows and a duplicate ID."""
    return [
        (1, None, "web"),
        (2, "", "web"),
        (3, " \t\r\n\x0b\x0c", None),
        (None, generate_text(1, 40), "web"),
        (None, None, None),
        (5, generate_text(2, 60), "books"),
        (5, generate_text(2, 60), "books"),
        (6, generate_text(2, 60), None),
        (7, generate_text(3, 30), "books"),
        (7, generate_text(4, 30), "books"),
        (8, generate_text(5, 60_000), "web"),
        (9, "x" * 200_000, "Web"),
        (-10, "Grüße aus 東京 😀\n\n" + generate_text(6, 25), "ü"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(result_df: DataFrame, *overwritten: str) -> None:
    """Assert that column names are unique and exactly the ``overwritten`` conflicting columns changed value."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first().asDict()
    assert [name for name in CONFLICTING_COLUMNS if row[name] != name] == [
        name for name in CONFLICTING_COLUMNS if name in overwritten
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
