"""Test that each query returns the same columns, types and rows as its reference SQL."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from plumbline.cli import discover_queries
from plumbline.queries.history import active_document_counts
from plumbline.queries.history_sql import EXACT_ACTIVE_DOCUMENT_COUNTS
from plumbline.runtime import BLOCK_ROWS_SETTING
from tests.results import assert_matches_sql, collect_rows, run_sql

QUERIES = discover_queries()


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


@pytest.fixture(scope="module")
def results(request, spark, small_data, awkward_data):
    """Precompute the selected test cases in a thread pool, since query planning dominates their runtime.

    The edge-case dataset uses a tiny block size so that its projects span many blocks, as a large programme would.
    """
    small_block_session = spark.newSession()
    small_block_session.conf.set(BLOCK_ROWS_SETTING, "32")
    inputs = {
        "small_data": (spark, small_data),
        "awkward_data": (small_block_session, awkward_data),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(name: str, data: str):
        return QUERIES[name](*inputs[data]).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(request, results, name, data):
    result = results[name, data].result()
    assert result.num_rows > 0
    assert_matches_sql(
        result, get_reference_sql(QUERIES[name]), request.getfixturevalue(data)
    )


@pytest.mark.parametrize("data", ["awkward_data", "large_data"])
def test_active_documents_are_estimated_within_five_percent(spark, request, data):
    folder = request.getfixturevalue(data)
    estimated = {
        row[:3]: row[3] for row in collect_rows(active_document_counts(spark, folder))
    }
    exact = {
        row[:3]: row[3]
        for row in collect_rows(run_sql(EXACT_ACTIVE_DOCUMENT_COUNTS, folder))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(2, 0.05 * count)
        for key, count in exact.items()
    )


@pytest.mark.parametrize(
    "name", ["portfolio_s_curve", "blocking_tasks", "clear_actions", "export_actions"]
)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_data, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, empty_data), get_reference_sql(query), empty_data)
