"""Test named queries against their reference SQL on sample, edge-case and empty tables."""

import re
from contextlib import ExitStack, contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from skygauge.plans import reports
from skygauge.plans.catalog import named_queries, load_reference_sql
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    settings,
    write_tables,
)

QUERIES = named_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_reference_sql(query)
]
MAIN_REPORTS = ("clear_spring", "country_monthly", "swing")
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@contextmanager
def explaining_every_step(spark):
    """Print the physical plan of every DataFrame that is checkpointed or saved."""

    def patch_with_explain(target_class, method_name, get_df):
        original_method = getattr(target_class, method_name)

        def explain_and_call(self, *args, **kwargs):
            get_df(self).explain()
            return original_method(self, *args, **kwargs)

        return mock.patch.object(target_class, method_name, explain_and_call)

    with ExitStack() as patches:
        patches.enter_context(
            patch_with_explain(type(spark.range(0)), "checkpoint", lambda df: df)
        )
        patches.enter_context(
            patch_with_explain(DataFrameWriter, "save", lambda writer: writer._df)
        )
        yield


def mark_sweep_unless_report(name, prefixes=""):
    is_report = QUERIES[name].__module__ == reports.__name__ and name.startswith(
        prefixes
    )
    return pytest.param(name, marks=[] if is_report else [pytest.mark.sweep])


@pytest.mark.parametrize(
    "name", [mark_sweep_unless_report(name) for name in QUERIES_WITH_SQL]
)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, name):
    query = QUERIES[name]
    assert (
        assert_matches_sql(
            query(spark, sample_dir), load_reference_sql(query), sample_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_edge_cases_without_cross_joins_or_row_udfs(
    spark, awkward_dir, capsys, name
):
    query = QUERIES[name]
    with explaining_every_step(spark):
        result_df = query(spark, awkward_dir)
    result_df.explain()
    assert not UNSCALABLE_OPERATOR_PATTERN.findall(capsys.readouterr().out)
    if name in QUERIES_WITH_SQL:
        assert assert_matches_sql(result_df, load_reference_sql(query), awkward_dir) > 0
    else:
        result_df.collect()


@pytest.mark.parametrize(
    "name", [mark_sweep_unless_report(name, MAIN_REPORTS) for name in QUERIES_WITH_SQL]
)
def test_query_matches_sql_on_edge_cases_with_large_data_settings(
    spark, awkward_dir, name
):
    query = QUERIES[name]
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_matches_sql(
            query(spark, awkward_dir), load_reference_sql(query), awkward_dir
        )


@pytest.mark.sweep
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_on_empty_tables(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path, {})).collect() == []


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    QUERIES["degree_days"](spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(metric,temperature)" in plan
    assert "GreaterThanOrEqual(value,220.0)" in plan
    assert "received_at" not in plan
