"""Tests for landed tables: row parity, partition pruning and joins that never shuffle model text."""

import re
import shutil

import pytest
from pyspark.sql import DataFrameWriter

from sqlinlay.cli import main
from sqlinlay.operators import calls, sync
from sqlinlay.plans import scans
from sqlinlay.sources import landing
from sqlinlay.sources.store import Store
from sqlinlay.sources.tables import Tables, select_report
from tests.made_up import model_text
from tests.support import (
    assert_rows_equal,
    to_local_path,
    get_query_plan,
    settings,
    write_tree,
)


@pytest.fixture(scope="module")
def landed(spark, tables, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("landed"))
    snapshot = scans.land_tables(tables.queries, tables.files, store, tables.folder)
    return Tables(spark, snapshot.tree("tables"))


def get_shuffled_columns(df):
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df, "formatted")
    )
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


def test_landed_tables_match_source_and_resolve_non_landed_tables(tables, landed):
    for table_name in "report_files", "query_files", "deploy_targets":
        assert landed.read(table_name).schema == tables.read(table_name).schema
        assert_rows_equal(landed.read(table_name), tables.read(table_name).collect())


def test_copy_with_special_characters_in_path_is_registered_in_session(
    spark, landed, tmp_path
):
    copy_dir = shutil.copytree(
        to_local_path(landed.folder), tmp_path / "it's a%20[1]{x}"
    )
    assert_rows_equal(Tables(spark, str(copy_dir)).files, landed.files.collect())


def test_single_report_read_uses_partition_pruning(spark, tables, landed):
    queries_df, files_df = select_report("Trade Overview", landed.queries, landed.files)
    for df in queries_df, calls.extract_calls(files_df):
        filter_match = re.search(
            r"PartitionFilters: \[(.*)\]", get_query_plan(df, "formatted")
        )
        assert re.search(r"report_bucket#\d+ = \d+", filter_match[1])
    assert_rows_equal(
        files_df, tables.files.filter("report = 'Trade Overview'").collect()
    )


@pytest.mark.parametrize(
    "operator", [sync.detect_drift, sync.patch_models, sync.sync_queries]
)
def test_landed_tables_avoid_shuffling_model_text(
    spark, tables, landed, monkeypatch, operator
):
    def run_operator(input_tables):
        shuffled_cols = set()
        original_write = DataFrameWriter.parquet

        def spy_write(writer, *args):
            shuffled_cols.update(get_shuffled_columns(writer._df))
            original_write(writer, *args)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", spy_write)
            result_df = operator(input_tables.queries, input_tables.files)
        return (shuffled_cols | get_shuffled_columns(result_df)) & {
            "text",
            "model_canon",
        }, result_df.collect()

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        (baseline_shuffled, expected_rows), (landed_shuffled, rows) = run_operator(
            tables
        ), run_operator(landed)
    assert baseline_shuffled and not landed_shuffled
    assert_rows_equal(rows, expected_rows)


def test_bucket_counts_scale_with_table_size(tables, monkeypatch):
    monkeypatch.setattr(landing, "input_bytes", lambda _: 100 << 40)
    n_report_buckets, n_path_buckets, _ = landing.Layout.fitting(tables.files)
    assert n_report_buckets > 50 and n_path_buckets > 5000
    assert 200 << 20 < (100 << 40) / (n_report_buckets * n_path_buckets) < 300 << 20


def test_table_commands_accept_landed_folder_as_input(spark, tmp_path, store):
    model_bytes = model_text("SELECT 1").encode()
    project_files = {"A/Model/tables/t.m": model_bytes, "A/queries/t.sql": b"SELECT 2"}
    assert (
        main(
            ["land-folder", write_tree(tmp_path / "in", project_files), store.location],
            spark,
        )
        == 0
    )
    cli_args = [store.latest().tree("tables"), str(tmp_path / "out"), "--report", "A"]
    assert main(["sync-queries", *cli_args], spark) == 0
    assert (
        Store(spark, tmp_path / "out").latest().read("outcomes").first().status
        == "updated"
    )
