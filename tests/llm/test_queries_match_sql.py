"""Test the corpus queries that have a SQL equivalent against DuckDB."""

import pytest

from patronage.llm import queries, queries_sql
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql_on_sample_tables(spark, medium_dir, query, sql):
    assert_matches_sql(query(spark, medium_dir), sql, medium_dir)
