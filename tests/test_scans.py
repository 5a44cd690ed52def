"""Tests that incremental scans avoid redundant folder listings and read only changed files."""

import os
import time
from pathlib import Path

import pytest

from sqlinlay.operators import execution, sync
from sqlinlay.plans import folders, refresh, scans
from sqlinlay.sources import tree
from sqlinlay.sources.store import Store
from tests.made_up import model_text
from tests.support import assert_rows_equal, read_tree_contents, write_tree

TABLES = "listing", "model_files", "query_files", "undecodable"
ENTRIES_PER_REPORT = 6


@pytest.fixture
def folder(tmp_path):
    models = {
        f"{name}/Model/tables/t.m": model_text("SELECT 1").encode() for name in "ABCD"
    }
    return write_tree(
        tmp_path / "in",
        models | {f"{name}/queries/t.sql": b"SELECT 2" for name in "ABCD"},
    )


@pytest.fixture
def listed(monkeypatch):
    """Return a list that records the entry count of each `tree.list_entries` call."""
    entry_counts = []
    original_list_entries = tree.list_entries

    def spy_list_entries(*args):
        entries_df = original_list_entries(*args)
        entry_counts.append(entries_df.count())
        return entries_df

    monkeypatch.setattr(tree, "list_entries", spy_list_entries)
    return entry_counts


@pytest.fixture
def opened(monkeypatch, tmp_path, folder):
    """Return a function that lists the files opened by Spark tasks since its previous call."""
    log_path = tmp_path / "opened.log"
    original_read_chunks = tree.read_chunks

    def spy_read_chunks(filesystem, path):
        with log_path.open("a") as log_file:
            log_file.write(f"{Path(path).relative_to(folder)}\n")
        return original_read_chunks(filesystem, path)

    def drain_opened_paths():
        paths = sorted(log_path.read_text().splitlines())
        log_path.write_text("")
        return paths

    monkeypatch.setattr(tree, "read_chunks", spy_read_chunks)
    return drain_opened_paths


def test_incremental_scan_reads_only_changed_files_and_matches_full_scan(
    spark, folder, store, opened
):
    scans.scan_folder(folder, store)
    assert len(opened()) == 8
    unchanged_snapshot = scans.scan_folder(folder, store)
    assert opened() == unchanged_snapshot.read("changes").collect() == []

    # Cover an mtime-only change, a size-only change and a new file with invalid UTF-8.
    resized_path = Path(folder, "B/Model/tables/t.m")
    original_times_ns = resized_path.stat().st_atime_ns, resized_path.stat().st_mtime_ns
    edits = {
        "A/queries/t.sql": b"SELECT 3",
        "B/Model/tables/t.m": b"",
        "E/queries/u.sql": b"\xff",
    }
    write_tree(folder, edits | {"A/logo.png": b""})
    os.utime(resized_path, ns=original_times_ns)
    Path(folder, "C/Model/tables/t.m").unlink()
    snapshot = scans.scan_folder(folder, store)
    assert opened() == sorted(edits)
    expected_changes = zip(
        [*edits, "C/Model/tables/t.m"], ["modified", "modified", "added", "removed"]
    )
    assert_rows_equal(snapshot.read("changes").drop("report"), expected_changes)

    full_snapshot = scans.scan_folder(folder, Store.temporary(spark))
    for table_name in TABLES:
        assert_rows_equal(
            snapshot.read(table_name), full_snapshot.read(table_name).collect()
        )


def test_single_report_scan_lists_and_updates_only_that_report(
    folder, store, listed, opened
):
    initial_snapshot = scans.scan_folder(folder, store)
    write_tree(folder, {f"{name}/queries/t.sql": b"SELECT 33" for name in "AB"})
    opened()
    snapshot = scans.scan_folder(folder, store, "A")
    assert listed == [4 * ENTRIES_PER_REPORT, ENTRIES_PER_REPORT]
    assert opened() == ["A/queries/t.sql"]
    expected_rows = [("A", "SELECT 33"), *((name, "SELECT 2") for name in "BCD")]
    assert_rows_equal(
        snapshot.read("query_files").select("report", "sql_text"), expected_rows
    )
    assert snapshot.read("listing").count() == 4 * ENTRIES_PER_REPORT
    assert snapshot.folders("model_files") == initial_snapshot.folders("model_files")


def test_model_scan_does_not_mask_changes_from_query_scan(folder, store):
    scans.scan_folder(folder, store)
    write_tree(folder, {"A/queries/t.sql": b"SELECT 33"})
    assert scans.scan_model_files(folder, store).read("changes").isEmpty()
    assert scans.scan_query_files(folder, store).read("changes").count() == 1


def test_recent_mtime_is_treated_as_unstable(monkeypatch):
    second_ns = 10**9
    monkeypatch.setattr(time, "time_ns", lambda: 100 * second_ns + 5)
    mtimes = [
        None,
        0,
        100 * second_ns + 1,
        99 * second_ns,
        99 * second_ns + 1,
        97 * second_ns,
    ]
    assert list(map(tree._get_stable_mtime, mtimes)) == [None] * 4 + mtimes[4:]


def test_table_jobs_run_from_stored_scan_without_source_folder(
    spark, tables, expected, store
):
    folder = folders.unpack_uploads(tables.uploads, Store.temporary(spark)).tree(
        "reports"
    )
    snapshot = scans.scan_folder(folder, store)
    all_queries = expected.uploaded.queries
    report_queries = {
        path: sql for path, sql in all_queries.items() if path.startswith("A/")
    }
    for report, queries in (None, all_queries), ("A", report_queries):
        outcomes_df = sync.sync_queries(*scans.load_scanned_tables(snapshot, report))
        expected_rows = [
            (path, *x)
            for path, x in expected.uploaded.with_queries(queries).outcomes.items()
        ]
        assert_rows_equal(
            outcomes_df.select("query_path", "path", "status", "new_text"),
            expected_rows,
        )


def test_refresh_lists_all_reports_once_then_only_target_report(
    spark, folder, store, listed
):
    warehouse = execution.create_warehouse_session(spark, folder, [])
    refresh.refresh_folder_tree(folder, "A", warehouse, store)
    assert listed == [4 * ENTRIES_PER_REPORT]

    write_tree(folder, {"A/queries/t.sql": b"SELECT * FROM range(3)"})
    snapshot = refresh.refresh_folder_tree(folder, "A", warehouse, store)
    assert listed[1:] == [ENTRIES_PER_REPORT]
    assert_rows_equal(
        snapshot.read("calls").select("rewritten", "status", "n_rows"),
        [(True, "ok", 3)],
    )
    assert len(read_tree_contents(snapshot.last_export("reports"))) == 2
    synced_files = {
        "A/Model/tables/t.m": model_text("\nSELECT * FROM range(3)\n").encode()
    }
    assert (
        read_tree_contents(snapshot.tree("reports"))
        == read_tree_contents(folder) | synced_files
    )
