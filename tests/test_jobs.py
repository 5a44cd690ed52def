"""Tests for the batch jobs' side outputs, incremental processing and idempotency."""

import os
import sys
from collections import Counter
from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from sqlinlay.cli import main
from sqlinlay.operators import events, formatting, lineage, sync
from sqlinlay.operators.catalog import extract_catalog
from sqlinlay.plans import deploy, edits, extract, history, ingest
from sqlinlay.sources.tables import SCHEMAS, UnknownReportError
from tests.made_up import model_text
from tests.support import (
    assert_rows_equal,
    create_files_df,
    create_queries_df,
    read_tree_contents,
)


def split_into_batches(df, key_col):
    """Split rows into two batches by key hash, ignoring event time, then replay the first."""
    in_first_batch = F.pmod(F.xxhash64(key_col), F.lit(2)) == 0
    return [
        df.filter(in_first_batch),
        df.filter(~in_first_batch),
        df.filter(in_first_batch),
    ]


def to_tree_contents(path_text_pairs):
    return {path: text.encode() for path, text in path_text_pairs if text is not None}


def test_extract_writes_malformed_calls_name_conflicts_and_counts(
    tables, expected, store
):
    snapshot = extract.extract_catalog(tables.files, store)
    malformed_rows = [
        (row[0], row[1], row[4]) for row in expected.extract_calls() if row[4]
    ]
    assert_rows_equal(snapshot.read("malformed_calls"), malformed_rows)
    conflict_rows = [
        (r.path, r.call_idx, len(g))
        for g in expected.stored.conflicts.values()
        for r in g
    ]
    assert_rows_equal(
        snapshot.read("name_conflicts").select("path", "call_idx", "n_queries"),
        conflict_rows,
    )
    counts_by_root = Counter(row.root for row in expected.stored.catalog)
    count_rows = [
        ("root", r[0], counts_by_root[r[0]])
        for r in expected.discover_roots()
        if not r[4]
    ]
    assert_rows_equal(
        snapshot.read("counts"), [*count_rows, ("total", "", counts_by_root.total())]
    )


@pytest.mark.parametrize(
    "job",
    [
        lambda files_df, store, report: extract.extract_catalog(
            files_df, store, report
        ),
        lambda files_df, store, report: extract.extract_named_reports(
            report, files_df, store
        ),
    ],
)
def test_extracting_one_report_replaces_only_its_rows(spark, store, job):
    paths = ["A/Model/tables/t.m", "B/Model/tables/t.m"]
    extract.extract_catalog(
        create_files_df(spark, dict.fromkeys(paths, model_text("SELECT 1"))), store
    )
    no_calls_df = create_files_df(spark, dict.fromkeys(paths, "no calls any more"))
    assert_rows_equal(
        job(no_calls_df, store, "A").read("catalog").select("path"), [(paths[1],)]
    )
    with pytest.raises(UnknownReportError):
        job(no_calls_df, store, "a")


def test_incremental_catalog_update_matches_full_rebuild(tables, expected, store):
    extract.init_catalog(tables.files, store)
    for batch_df in split_into_batches(tables.events, "event_id"):
        snapshot = extract.update_catalog(batch_df, store)
    assert_rows_equal(
        snapshot.read("catalog"), expected.extract_catalog(expected.after_events)
    )
    assert_rows_equal(snapshot.read("changes"), [])


def test_apply_file_events_handles_out_of_order_and_replayed_batches(
    tables, expected, store
):
    for batch_df in split_into_batches(tables.events, "event_id"):
        snapshot = ingest.apply_file_events(tables.files, batch_df, store)
    assert_rows_equal(snapshot.read("files"), expected.apply_file_events())


def test_late_arriving_revisions_correct_history(tables, expected, store):
    for batch_df in split_into_batches(tables.revisions, "revision_id"):
        snapshot = history.merge_revision_history(batch_df, store)
    assert_rows_equal(snapshot.read("history"), expected.query_history())


def test_validate_targets_handles_out_of_order_and_replayed_batches(
    tables, expected, store
):
    for batch_df in split_into_batches(tables.targets, "target_id"):
        snapshot = deploy.validate_targets(batch_df, tables.files, store)
    statuses = list(expected.validate_targets())
    assert_rows_equal(
        snapshot.read("active").select("target_id"),
        [r[:1] for r in statuses if r[0] == r[2]],
    )
    rejected_rows = [row[:2] for row in statuses if row[2] is None]
    assert_rows_equal(
        snapshot.read("rejected").select("target_id", "reason"), rejected_rows
    )


def test_reach_summaries_merge_across_batches(tables, expected, store):
    for batch_id, batch_df in zip(
        "aba", split_into_batches(extract_catalog(tables.files), "fingerprint")
    ):
        snapshot = extract.update_source_reach(batch_df, batch_id, store)
    estimates = lineage.estimate_reach(snapshot.read("summaries")).collect()
    assert {row.source for row in estimates} == expected.readers.keys()
    for source, n_queries, n_forms, n_reports in estimates:
        rows = [row for row, _ in expected.readers[source]]
        assert n_queries == len(rows)
        assert n_forms == pytest.approx(len({row.form for row in rows}), rel=0.03)
        assert n_reports == pytest.approx(len({row.report for row in rows}), rel=0.03)


def test_publish_exports_new_query_files_and_is_idempotent(tables, expected, store):
    expected_files = to_tree_contents(
        (path, sql) for path, (sql, _) in expected.stored.published.items()
    )
    snapshot = extract.publish_query_files(tables.queries, tables.files, store)
    assert read_tree_contents(snapshot.tree("query_files")) == expected_files
    conflicting_dirs = {(report_dir,) for report_dir, _ in expected.stored.conflicts}
    assert_rows_equal(snapshot.read("held_back").select("report_dir"), conflicting_dirs)
    rerun_snapshot = extract.publish_query_files(
        snapshot.read("query_files"), tables.files, store
    )
    assert read_tree_contents(rerun_snapshot.tree("query_files")) == expected_files


def test_publishing_one_report_preserves_other_reports(spark, store):
    def create_models_df(sql):
        return create_files_df(
            spark, {f"{name}/Model/tables/t.m": model_text(sql) for name in "AB"}
        )

    queries_df = create_queries_df(
        spark, {"A/queries/stale.sql": "old", "C/queries/own.sql": "own"}
    )
    initial_snapshot = extract.publish_query_files(
        queries_df, create_models_df("SELECT 1"), store
    )
    snapshot = extract.publish_query_files(
        queries_df, create_models_df("SELECT 2"), store, "A"
    )
    other_report_rows = (
        initial_snapshot.read("query_files").filter("report != 'A'").collect()
    )
    assert_rows_equal(
        snapshot.read("query_files").filter("report != 'A'"), other_report_rows
    )
    expected_files = read_tree_contents(initial_snapshot.tree("query_files")) | {
        "A/queries/t.sql": b"SELECT 2\n"
    }
    assert (
        read_tree_contents(snapshot.tree("query_files")) == expected_files
        and len(expected_files) == 3
    )

    output_dir = extract.publish_query_files(
        queries_df, create_models_df("DELETE"), store, "A"
    ).tree("query_files")
    assert os.listdir(f"{output_dir}/A/queries".removeprefix("file:")) == []


def test_detects_rename_when_save_precedes_delete(spark):
    saved_at = datetime(2026, 1, 1, 9, 0, 0)
    deleted_at = datetime(2026, 1, 1, 9, 0, 1)
    rows = [
        (1, "R", "R/New.m", False, model_text("SELECT 1"), 7, saved_at, saved_at),
        (2, "R", "R/Old.m", True, None, 7, deleted_at, deleted_at),
    ]
    events_df = spark.createDataFrame(rows, SCHEMAS["file_events"])
    renames_df = events.detect_renamed_models(
        events_df, create_files_df(spark, {"R/Old.m": model_text("select 1")})
    )
    assert_rows_equal(renames_df, [(2, "R/Old.m", "R/New.m", "old.sql", "new.sql")])


def test_merge_uploads_is_idempotent(tables, store):
    snapshot = ingest.merge_uploads(tables.files, tables.uploads, store)
    assert (
        snapshot.read("failed_transfers").count()
        == tables.uploads.filter("content IS NULL").count()
    )
    rerun_snapshot = ingest.merge_uploads(
        snapshot.read("model_files"), tables.uploads, store
    )
    assert_rows_equal(
        rerun_snapshot.read("model_files").select("action").distinct(),
        [("kept",), ("unchanged",)],
    )
    assert_rows_equal(rerun_snapshot.read("deleted"), [])


def test_sync_exports_only_updated_models(tables, expected, store):
    snapshot = edits.sync_queries(tables.queries, tables.files, store)
    updated_files = to_tree_contents(
        (path, text) for path, (_, text) in expected.stored.updates.items()
    )
    assert read_tree_contents(snapshot.tree("model_files")) == updated_files
    assert snapshot.read("counts").filter("scope = 'total'").first().n_updated == len(
        updated_files
    )


def test_sync_assigns_expected_statuses_and_is_idempotent(spark):
    models = {
        "Sales.tmdl": model_text("SELECT 1"),
        "Sales 2024.tmdl": model_text("SELECT 1"),
        "Short.M": '😀 Value.NativeQuery(s, "SELECT " & F("x"))',
        "Fenced.tmdl": model_text("SELECT 1", fenced=True),
        "Twice.tmdl": model_text("SELECT 1") * 2,
        "Empty.tmdl": model_text(""),
        "Trimmed.tmdl": model_text("\nSELECT 'a\nb'\n"),
        "a b/x.m": model_text("SELECT 1", "Foo"),
        "a/x.m": model_text("select\n1", "Foo"),
    }
    cases = {
        "sales": ("SELECT 2", "Sales.tmdl", "superseded"),
        "sales_2": ("SELECT 3", "Sales.tmdl", "updated"),
        "sales_2024": ("SELECT 4", "Sales 2024.tmdl", "updated"),
        "short": ('SELECT 5, {{F("x")}}', "Short.M", "updated"),
        "fenced": ("SELECT 'a\nb'", "Fenced.tmdl", "unsafe_patch"),
        "twice": ("SELECT 6", "Twice.tmdl", "multi_call"),
        "empty": ("SELECT 7", "Empty.tmdl", "no_call"),
        "trimmed": ("SELECT 'a  \nb'", "Trimmed.tmdl", "no_text_change"),
        "foo": ("SELECT 1\n", "a/x.m", "unchanged"),
        "other": ("SELECT 8", None, "unmatched"),
        "foo_2": (None, None, "unreadable"),
        "old/sales": ("SELECT 9", None, "not_syncable"),
    }
    files_df = create_files_df(
        spark, {f"R/Model/tables/{name}": text for name, text in models.items()}
    )
    queries_df = create_queries_df(
        spark, {f"R/queries/{n}.sql": case[0] for n, case in cases.items()}
    )
    outcomes_df = sync.sync_queries(queries_df, files_df)
    assert_rows_equal(
        outcomes_df.select("query_path", "path", "status"),
        [
            (f"R/queries/{n}.sql", p and f"R/Model/tables/{p}", s)
            for n, (_, p, s) in cases.items()
        ],
    )
    patched_text = (
        outcomes_df.filter(F.col("path").endswith("Short.M")).first().new_text
    )
    assert (
        patched_text == '😀 Value.NativeQuery(s, "#(lf)SELECT 5, " & F("x") & "#(lf)")'
    )

    synced_df = sync.apply_updates(files_df, sync.updates(outcomes_df)).withColumn(
        "is_dir", F.lit(False)
    )
    assert sync.updates(sync.sync_queries(queries_df, synced_df)).isEmpty()


def test_rename_source_tables_writes_only_affected_queries_and_models(spark, store):
    files_df = create_files_df(
        spark, {f"R/Model/tables/{n}.m": model_text("SELECT 0") for n in "ab"}
    )
    sql_by_path = {
        "R/queries/a.sql": "SELECT 'old.t' FROM OLD.T",
        "R/queries/b.sql": "SELECT 1 FROM old.t2",
    }
    snapshot = edits.rename_source_tables(
        create_queries_df(spark, sql_by_path), files_df, {"Old.T": "new.T"}, store
    )
    edited_files = {"R/queries/a.sql": b"SELECT 'old.t' FROM new.T"}
    assert read_tree_contents(snapshot.tree("query_files")) == edited_files
    assert read_tree_contents(snapshot.tree("model_files")).keys() == {
        "R/Model/tables/a.m"
    }


def test_formatter_failures_are_isolated_per_file(spark, store):
    outputs = {"change": "CHANGED", "keep": "keep", "none": None, "surrogate": "\ud800"}
    sql_by_path = {f"R/queries/{sql}.sql": sql for sql in [*outputs, "raise", None]}
    snapshot = edits.format_queries(
        create_queries_df(spark, sql_by_path), store, "R", lambda sql: outputs[sql]
    )
    assert read_tree_contents(snapshot.tree("query_files")) == {
        "R/queries/change.sql": b"CHANGED"
    }
    assert ("R/queries/raise.sql", "KeyError: 'raise'") in snapshot.read(
        "failures"
    ).collect()
    assert_rows_equal(
        snapshot.read("counts"), [("report", "R", 6, 1, 4), ("total", "", 6, 1, 4)]
    )


def test_job_recovers_from_worker_crashes(spark, store):
    def flaky_formatter(sql):
        if sql.endswith("7") and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return sql.upper()

    sql_by_path = {f"R/queries/{i}.sql": f"select {i}" for i in range(40)}
    snapshot = edits.format_queries(
        create_queries_df(spark, sql_by_path), store, formatter=flaky_formatter
    )
    expected_rows = [(path, sql.upper()) for path, sql in sql_by_path.items()]
    assert_rows_equal(
        snapshot.read("outcomes").select("query_path", "new_sql"), expected_rows
    )
    assert read_tree_contents(snapshot.tree("query_files")) == to_tree_contents(
        expected_rows
    )


def test_formats_queries_with_external_command(spark):
    script = "import sys; s = input(); sys.exit('no good') if s == 'bad' else print(s.strip('x'))"
    formatter = formatting.make_command_formatter([sys.executable, "-c", script])
    sql_by_path = {
        f"R/queries/{i}.sql": sql for i, sql in enumerate(["xé", "b\n", "bad", "xx"])
    }
    outcomes_df = formatting.format_queries(
        create_queries_df(spark, sql_by_path), formatter
    )
    assert_rows_equal(
        outcomes_df.select(
            "status", "new_sql", F.substring_index("error", sys.executable, -1)
        ),
        [
            ("changed", "é\n", None),
            ("unchanged", "b\n", None),
            ("failed", "bad", " ended with status 1: no good"),
            ("failed", "xx", " printed nothing"),
        ],
    )


def test_unavailable_formatter_executable_fails_job(tables, store, tmp_path):
    executable = tmp_path / "formatter"
    with pytest.raises(formatting.FormatterUnavailableError):
        formatting.make_command_formatter([str(executable)])

    executable.touch(mode=0o755)
    formatter = formatting.make_command_formatter([str(executable)])
    executable.chmod(0o644)
    with pytest.raises(PythonException, match="cannot start"):
        edits.format_queries(tables.queries, store, formatter=formatter)
    assert not store.latest().table_names()


def test_each_deploy_request_is_exported_to_separate_folder(tables, expected, store):
    snapshot = deploy.retarget_parameters(tables.targets, tables.files, store)
    rows = list(expected.retarget_parameters())
    expected_files = to_tree_contents((f"{row[0]}/{row[1]}", row[-1]) for row in rows)
    assert read_tree_contents(snapshot.tree("parameter_files")) == expected_files

    snapshot = deploy.onboard_tenants(
        tables.targets, tables.queries, tables.files, store
    )
    expected_files = to_tree_contents(
        (f"{row[0]}/{row[1]}", row[-1]) for row in expected.onboard_tenants()
    )
    assert read_tree_contents(snapshot.tree("changed_files")) == expected_files
    assert_rows_equal(
        snapshot.read("unset_parameters"), [row[:2] for row in rows if row[-1] is None]
    )


def test_restores_single_report_to_point_in_time(tables, expected, store):
    as_of = datetime(2026, 2, 15, 1)
    report = tables.revisions.tail(1)[0].report
    snapshot = history.restore_queries(
        tables.queries, tables.revisions, as_of, store, report
    )
    expected_rows = [
        row[:2]
        for row in expected.restore_queries(as_of)
        if row[0].startswith(f"{report}/")
    ]
    assert read_tree_contents(snapshot.tree("query_files")) == to_tree_contents(
        expected_rows
    )


def test_cli_retargets_single_report(spark, data_dir, store):
    request_args = [
        "--request",
        "Trade Overview",
        "UAT",
        "uat.example.test",
        "tenant_7",
    ]
    assert main(["retarget", data_dir, store.location, *request_args], spark) == 0
    [content] = read_tree_contents(store.latest().tree("parameter_files")).values()
    assert b'expression database = "tenant_7" meta' in content


@pytest.mark.parametrize(
    "job", ["extract-catalog", "publish", "format-queries", "sync-queries"]
)
def test_cli_rejects_unknown_report(spark, data_dir, store, capsys, job):
    assert main([job, data_dir, store.location, "--report", "No Such"], spark) == 1
    assert "unknown report: 'No Such'" in capsys.readouterr().err
