"""Test that every query with a SQL equivalent matches DuckDB's results on the same tables."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql

MODULES = ("ledgers", "segments", "values", "forecasts", "trends", "loads", "live")


def build_query_cases():
    """Yield a case for each query on the sample tables, and on the edge-case ledgers if it reads no other tables."""
    for module_name in MODULES:
        query_module = importlib.import_module(f"patronage.queries.{module_name}")
        statements = vars(
            importlib.import_module(f"patronage.queries.{module_name}_sql")
        )
        for constant in filter(re.compile("[A-Z][A-Z_]*").fullmatch, statements):
            name, sql = constant.lower(), statements[constant]
            yield pytest.param(
                (getattr(query_module, name), sql, "small_dir"), id=f"{name}-sample"
            )
            if not re.search("lineitem|model_candidates|ledger_csv_lines", sql):
                yield pytest.param(
                    (getattr(query_module, name), sql, "awkward_dir"),
                    id=f"{name}-awkward",
                )


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, awkward_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    data_dirs = {"small_dir": small_dir, "awkward_dir": awkward_dir}

    def compare(query, sql, dataset):
        assert_matches_sql(query(spark, data_dirs[dataset]), sql, data_dirs[dataset])

    selected_cases = [
        test.callspec.params["case"]
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", list(build_query_cases()))
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
