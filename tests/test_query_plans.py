"""Tests for the physical query plans of the most expensive operators."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from sqlinlay.functions.formula import CALL_NAME
from sqlinlay.operators import calls, catalog, formatting, layout, matching, runs, sync
from sqlinlay.sources.tables import select_report
from tests.support import get_query_plan, settings

OPERATORS = {
    "roots": lambda t: layout.discover_roots(t.files),
    "catalog": lambda t: catalog.extract_catalog(t.files),
    "format": lambda t: formatting.format_queries(t.queries),
    "match": lambda t: matching.match_queries(t.queries, t.files),
    "drift": lambda t: sync.detect_drift(t.queries, t.files),
    "sync": lambda t: sync.updates(sync.sync_queries(t.queries, t.files)),
    "blame": lambda t: runs.blame_failed_refreshes(t.runs, t.revisions),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_core_operators_avoid_python_udfs_use_equi_joins_and_parse_once(
    spark, tables, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans.append(get_query_plan(OPERATORS[name](tables)))
    assert not re.search(
        "Python|InArrow|Cartesian|Broadcast|SinglePartition", "".join(plans)
    )
    # Sync is allowed one extra parse because it re-reads the few models that it patches.
    parse_counts = [plan.count(re.escape(CALL_NAME) + "(?=([^(]") for plan in plans]
    assert max(parse_counts) <= 1 and sum(parse_counts) <= 1 + (name == "sync")


def test_assign_model_files_prunes_text_column(tables):
    assert "text" not in get_query_plan(layout.assign_model_files(tables.files))


def test_report_filter_is_pushed_down_to_scan(spark, tables):
    [files_df] = select_report("Trade Overview", tables.files)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(report,Trade Overview)" in get_query_plan(
            calls.extract_calls(files_df)
        )
