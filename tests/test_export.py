"""Test that exports are incremental and that a single-report run modifies only that report."""

import os
import shutil
from pathlib import Path

import pytest
from pyarrow import fs

from sqlinlay.cli import main
from sqlinlay.distributed.lookup import build_report_key
from sqlinlay.plans import extract, folders
from sqlinlay.sources import export
from sqlinlay.sources.storage import Folder
from sqlinlay.sources.tables import UnknownReportError
from tests.made_up import model_text
from tests.support import (
    assert_rows_equal,
    create_files_df,
    to_local_path,
    create_queries_df,
    read_tree_contents,
    write_tree,
)


def make_corpus(spark, **sql_overrides):
    """Build reports A, B and C with three tables each. Keyword arguments override A's table SQL."""
    sqls = {(report, name): f"SELECT {name}" for report in "ABC" for name in "xyz"}
    sqls |= {("A", name): sql for name, sql in sql_overrides.items()}
    sql_by_path = {
        f"{report}/Model/tables/{name}.m": sql for (report, name), sql in sqls.items()
    }
    return create_files_df(
        spark, {path: model_text(sql) for path, sql in sql_by_path.items()}
    )


def run_export(store, text_by_path):
    with store.commit() as draft:
        draft.export(
            "tree",
            store.spark.createDataFrame(
                text_by_path.items(), "path string, text string"
            ),
        )
    return draft


def get_write_actions(version, tree_name):
    return dict(version.receipts(tree_name).select("path", "action").dropna().collect())


def get_query_inodes(store):
    return {file.stat().st_ino for file in to_local_path(store.location).rglob("*.sql")}


def test_second_export_writes_only_changed_files(store):
    first = run_export(store, {"same": "1", "edited": "2", "stale": "3"})
    second = run_export(store, {"same": "1", "edited": "two", "new": "4"})
    assert get_write_actions(second, "tree") == {
        "same": "reused",
        "edited": "written",
        "new": "written",
    }
    assert read_tree_contents(second.tree("tree")) == {
        "same": b"1",
        "edited": b"two",
        "new": b"4",
    }
    assert read_tree_contents(first.tree("tree")) == {
        "same": b"1",
        "edited": b"2",
        "stale": b"3",
    }


def test_externally_modified_or_deleted_files_are_not_reused(store):
    text_by_path = {"edited": "1", "lost": "2"}
    first_dir = to_local_path(run_export(store, text_by_path).tree("tree"))
    (first_dir / "edited").write_text("9")
    (first_dir / "lost").unlink()
    assert read_tree_contents(run_export(store, text_by_path).tree("tree")) == {
        "edited": b"1",
        "lost": b"2",
    }


def test_object_store_export_skips_staging_and_uses_server_side_copy(
    tmp_path, monkeypatch
):
    # Simulate an object store with a filesystem of a different type.
    bucket = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(export, "resolve", lambda location: (bucket, location))
    monkeypatch.setattr(export, "_OBJECT_STORES", {bucket.type_name})
    receipt = export._StagedFileWriter("one").receipt("a/b.gz", b"plain", None, None)
    previous_receipt = receipt | {"location": "one"}
    assert (
        export._StagedFileWriter("two").receipt(
            "a/b.gz", b"plain", None, previous_receipt
        )["action"]
        == "reused"
    )
    assert sorted(os.listdir(tmp_path)) == ["one", "two"]
    assert read_tree_contents(tmp_path) == {
        "one/a/b.gz": b"plain",
        "two/a/b.gz": b"plain",
    }


def test_republishing_report_is_incremental_and_atomic(spark, store, monkeypatch):
    queries_df = create_queries_df(spark, {})
    edited_df = make_corpus(spark, y="SELECT 2", z="DELETE")
    before = extract.publish_query_files(queries_df, make_corpus(spark), store)
    old_tree = read_tree_contents(before.tree("query_files"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "write_text", lambda *_: 1 / 0)
        extract.publish_named_reports("A", queries_df, edited_df, store)
    assert (
        read_tree_contents(store.latest().tree("query_files")) == old_tree
        and len(old_tree) == 9
    )

    old_inodes = get_query_inodes(store)
    after = extract.publish_named_reports("A", queries_df, edited_df, store)
    report_a_files = {
        "A/queries/x.sql": b"SELECT x\n",
        "A/queries/y.sql": b"SELECT 2\n",
    }
    assert read_tree_contents(after.tree("query_files", "A")) == report_a_files
    assert after.tree("query_files", "B") == before.tree("query_files")
    changes = [("A/queries/y.sql", "changed"), ("A/queries/z.sql", "removed")]
    assert_rows_equal(after.read("changes").drop("sql_text"), changes)
    for table in "query_files", "queries_folders", "query_files_export":
        assert len(set(after.folders(table)) - set(before.folders(table))) == 1

    other_files = {
        path: content for path, content in old_tree.items() if not path.startswith("A/")
    }
    assert read_tree_contents(after.tree("query_files")) == report_a_files | other_files
    assert after.tree("query_files") == store.latest().tree("query_files")
    assert len(get_query_inodes(store) - old_inodes) == 1
    with pytest.raises(UnknownReportError):
        after.tree("query_files", "D")


def test_version_is_outdated_once_no_table_or_report_references_it(spark, store):
    def publish(report, *report_names):
        files_df = spark.createDataFrame(
            [(f"{x}/f", x) for x in report_names], "path string, text string"
        )
        with store.commit() as draft:
            draft.export_reports("tree", files_df, build_report_key(spark, report))

    assert store.outdated_versions() == []
    publish(None, "A", "B")
    publish("A", "A")
    publish("A", "A")
    assert store.outdated_versions() == [f"{store.location}/v000002"]
    shutil.rmtree(to_local_path(*store.outdated_versions()))
    assert read_tree_contents(store.latest().tree("tree")) == {"A/f": b"A", "B/f": b"B"}


def test_events_republish_only_affected_reports(spark, tables, expected, store):
    before = extract.publish_changed_reports(
        tables.events.limit(0), tables.queries, tables.files, store
    )
    empty_dfs = create_queries_df(spark, {}), create_files_df(spark, {})
    after = extract.publish_changed_reports(tables.events, *empty_dfs, store)
    assert_rows_equal(after.read("changes"), expected.publish_changed_reports())
    expected_files = {path: sql.encode() for path, sql in expected.republished.items()}
    assert read_tree_contents(after.tree("query_files")) == expected_files
    affected_dirs = {path.partition("/")[0] for path in expected.events} | {"queries"}
    assert (
        set(os.listdir(to_local_path(after.last_export("query_files"))))
        <= affected_dirs
    )
    assert set(os.listdir(to_local_path(before.tree("query_files")))) - affected_dirs


def test_folder_sync_reuses_unchanged_files(tmp_path, store):
    model = model_text("SELECT 1").encode()
    project = {
        "A/Model/tables/t.m": model,
        "A/queries/t.sql": b"SELECT 2",
        "A/logo.png": b"\x89",
    }
    input_dir = write_tree(tmp_path / "in", project)
    folders.sync_folder_tree(input_dir, store)
    write_tree(input_dir, {"A/queries/t.sql": b"select 1"})
    result = folders.sync_folder_tree(input_dir, store)
    assert list(get_write_actions(result, "reports").values()).count("reused") == 1
    assert read_tree_contents(result.tree("reports")) == read_tree_contents(input_dir)


def test_cli_prints_path_of_updated_reports_or_whole_tree(spark, tmp_path, capsys):
    input_dir = write_tree(
        tmp_path / "in", {f"{name}/queries/t.sql": b"select 1" for name in "AB"}
    )

    def format_and_read_tree(*options):
        assert (
            main(["format-folder", input_dir, str(tmp_path / "out"), *options], spark)
            == 0
        )
        [line] = (
            x
            for x in capsys.readouterr().out.splitlines()
            if x.startswith("tree reports")
        )
        return {
            Path(p).parts[0]: sql
            for p, sql in read_tree_contents(line.split(": ")[1]).items()
        }

    assert format_and_read_tree("--report", "A") == {
        "A": b"SELECT 1\n",
        "B": b"select 1",
    }
    assert format_and_read_tree("--report", "B") == {"B": b"SELECT 1\n"}
    assert format_and_read_tree("--report", "B", "--whole-trees") == dict.fromkeys(
        "AB", b"SELECT 1\n"
    )
