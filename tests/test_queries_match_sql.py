"""Compare each query with its DuckDB reference SQL on sample, edge-case and empty tables."""

import datetime as dt
import importlib
import importlib.util
import re
from functools import partial

import pytest

from tests.compare import assert_matches_sql, get_physical_plan, collect_rows
from tickerloom.plans import dashboard
from tickerloom.plans.catalog import all_queries
from tickerloom.session import run_concurrently

# These query arguments must match the values hardcoded in the reference SQL.
DATE_RANGE = {"start": dt.date(2023, 1, 2), "end": dt.date(2023, 6, 30)}
QUERIES = {name: partial(query) for name, query in all_queries().items()} | {
    "date_range_panel": partial(dashboard.analysis_panel, **DATE_RANGE),
    "date_range_ranking": partial(dashboard.date_range_ranking, **DATE_RANGE),
    "date_range_report": partial(dashboard.market_report, **DATE_RANGE),
    "as_of_ranking": partial(
        dashboard.as_of_ranking, clock=dt.datetime(2024, 7, 2, 12)
    ),
    "movers_for_month": partial(dashboard.movers_for_month, month="2023-06"),
}


def get_reference_sql(name):
    module = f"{QUERIES[name].func.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, sample_dir, odd_dir, empty_dir, name):
    def check_query(data_dir):
        result = QUERIES[name](spark, data_dir)
        assert not re.search(
            "Cartesian|NestedLoop|BatchEvalPython", get_physical_plan(result)
        )
        assert_matches_sql(result, get_reference_sql(name), data_dir)

    run_concurrently(
        spark,
        *(partial(check_query, folder) for folder in (sample_dir, odd_dir, empty_dir)),
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_query_without_sql_accepts_empty_tables(spark, empty_dir, name):
    expected = [("all", 0, 0, 0)] if name == "approx_feed_coverage" else []
    assert collect_rows(QUERIES[name](spark, empty_dir)) == expected
