"""Tests for reading and writing directory trees on disk, and for the folder-to-folder jobs."""

import shutil
from pathlib import Path

import pytest
from pyarrow import fs

from sqlinlay.cli import main
from sqlinlay.plans import folders, scans
from sqlinlay.sources import export, tree
from sqlinlay.sources.storage import Folder
from sqlinlay.sources.store import Store, UnwrittenFilesError
from sqlinlay.sources.tables import UnknownReportError
from tests.brute_force.text import house_style
from tests.made_up import model_text
from tests.support import (
    assert_rows_equal,
    create_files_df,
    create_queries_df,
    read_tree_contents,
    write_tree,
)

TABLES_DIR = "R/R.SemanticModel/definition/tables"
PARAMETERS_PATH = "R/R.SemanticModel/definition/expressions.tmdl"

# A synthetic project that deliberately includes invalid UTF-8 bytes.
PROJECT_FILES = {
    f"{TABLES_DIR}/_Measures.tmdl": b"\xef\xbb\xbf\xff"
    + model_text("select 1").encode()
    + b"\r\n",
    f"{TABLES_DIR}/Lanes.tmdl": model_text("select a from lanes").encode()
    + b"\r\n\xff",
    PARAMETERS_PATH: b'expression url = "old"\r\nexpression database = "one"\r\n',
    "R/queries/measures.sql": b"select 2\r\n",
    "R/queries/stale.sql": b"select 3",
    "R/queries/old/bad.sql": b"\xff",
    "R/.hidden/empty.m": b"",
    "R/archive.gz": b"not compressed at all",
    "Loose/100% a&b.m": model_text("select 4").encode(),
}


@pytest.fixture
def project(tmp_path):
    (tmp_path / "in/Hollow/Model/tables").mkdir(parents=True)
    return write_tree(tmp_path / "in", PROJECT_FILES)


@pytest.mark.parametrize("entries_per_descent", [0, 3, 1000])
def test_listing_finds_every_entry_once(spark, project, entries_per_descent):
    disk_entries = [
        (str(p.relative_to(project)), p.is_dir()) for p in Path(project).rglob("*")
    ]
    expected_rows = [
        (path, is_dir, len(PROJECT_FILES.get(path, b"")))
        for path, is_dir in disk_entries
    ]
    assert_rows_equal(
        tree.list_entries(spark, project, None, entries_per_descent).drop("stamp"),
        expected_rows,
    )


def test_listing_supports_other_filesystems(project):
    subtree_fs = fs.SubTreeFileSystem(project, fs.LocalFileSystem())
    local_entries = tree._walk(fs.LocalFileSystem(), project, "R", budget=1000)
    assert sorted(tree._walk(subtree_fs, "", "R", budget=1000)) == sorted(local_entries)


def test_listing_does_not_follow_circular_symlink(spark, project):
    Path(project, "Loose/again").symlink_to(project)
    entries_df = tree.list_entries(spark, project, "Loose").drop("n_bytes", "stamp")
    assert_rows_equal(entries_df, [("Loose", True), ("Loose/100% a&b.m", False)])


@pytest.mark.parametrize("name", ["Missing", "r", "..", "R/queries", ""])
def test_scan_raises_for_unknown_report(project, store, name):
    with pytest.raises(UnknownReportError):
        scans.scan_model_files(project, store, name)


def test_export_reports_invalid_paths_and_prevents_path_traversal(spark, tmp_path):
    invalid_paths = ["../escaped", "/absolute", "a//b", "x" * 300, "nul\0"]
    rows = [(path, "text") for path in [*invalid_paths, "fine"]]
    files_df = spark.createDataFrame(rows, "path string, content string")
    write_results = export.write_files(files_df, str(tmp_path / "out/tree")).collect()
    assert {result.path for result in write_results if result.error} == set(
        invalid_paths
    )
    assert read_tree_contents(tmp_path) == {"out/tree/fine": b"text"}


def test_sync_rewrites_one_file_and_copies_others_unchanged(project, store):
    synced_dir = folders.sync_folder_tree(project, store).tree("reports")
    expected_text = "\ufeff" + model_text("\nselect 2\n") + "\n"
    assert read_tree_contents(synced_dir) == PROJECT_FILES | {
        f"{TABLES_DIR}/_Measures.tmdl": expected_text.encode()
    }
    assert Path(synced_dir.removeprefix("file:"), "Hollow/Model/tables").is_dir()
    assert read_tree_contents(project) == PROJECT_FILES

    rerun_snapshot = folders.sync_folder_tree(synced_dir, store)
    assert rerun_snapshot.read("reports_export").filter("rewritten").isEmpty()


def test_named_report_without_model_folder_is_used_as_root(project, store):
    extracted_files = read_tree_contents(
        folders.extract_folder_tree(project, store, "Loose").tree("reports")
    )
    assert extracted_files == PROJECT_FILES | {
        "Loose/queries/100_a_b.sql": b"select 4\n"
    }


@pytest.mark.parametrize(
    "job",
    ["extract_folder_tree", "format_folder_tree", "sync_folder_tree", "setup_reports"],
)
def test_single_report_job_preserves_other_reports(project, store, job):
    output_dir = getattr(folders, job)(project, store, "Hollow").tree("reports")
    assert read_tree_contents(output_dir) == PROJECT_FILES
    runs_extraction = job in ("extract_folder_tree", "setup_reports")
    assert (
        Path(output_dir.removeprefix("file:"), "Hollow/queries").is_dir()
        == runs_extraction
    )


def test_job_fails_when_file_name_exceeds_storage_limit(spark, store, tmp_path, capsys):
    path = f"R/Model/tables/{'表' * 90}.tmdl"
    uploads_df = spark.createDataFrame(
        [(path, b"x"), ("R/a.m", b"y")], "path string, content binary"
    )
    with pytest.raises(UnwrittenFilesError, match="1 file") as exc_info:
        folders.unpack_uploads(uploads_df, store)
    assert_rows_equal(
        spark.read.parquet(exc_info.value.quarantine).drop("error"), [("reports", path)]
    )

    create_files_df(spark, {path: model_text("SELECT 1")}).write.parquet(
        f"{tmp_path}/report_files.parquet"
    )
    create_queries_df(spark, {}).write.parquet(f"{tmp_path}/query_files.parquet")
    assert main(["publish", str(tmp_path), store.location], spark) == 1
    assert "could not be written" in capsys.readouterr().err
    assert not store.latest().table_names()


def test_setup_recovers_after_interrupted_run(project, store, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "write_text", lambda *_: 1 / 0)
        folders.setup_reports(project, store)
    assert not store.latest().tree_names()

    snapshot = folders.setup_reports(project, store)
    retained_files = {
        path: content for path, content in PROJECT_FILES.items() if "stale" not in path
    }
    assert read_tree_contents(snapshot.tree("reports")) == retained_files | {
        "R/queries/measures.sql": b"SELECT 1\n",
        "R/queries/lanes.sql": b"SELECT a\nFROM lanes\n",
    }
    assert_rows_equal(
        snapshot.read("format_failures").select("query_path"),
        [("R/queries/old/bad.sql",)],
    )
    totals_df = snapshot.read("counts").filter("scope = 'total'")
    assert_rows_equal(totals_df, [("total", "", 2, 3, 2, 1, 0, 2, 0, 1)])


def test_cli_folder_workflow_end_to_end(spark, project, tmp_path, capsys):
    def run_cli(command, folder, *options):
        assert (
            main(
                [command, str(folder), str(tmp_path / command), *map(str, options)],
                spark,
            )
            == 0
        )
        return (
            Store(spark, tmp_path / command)
            .latest()
            .tree("reports")
            .removeprefix("file:")
        )

    work_dir = shutil.copytree(
        run_cli("format-folder", run_cli("extract-folder", project)), tmp_path / "work"
    )
    query_path = work_dir / "R/queries/lanes.sql"
    assert query_path.read_text() == house_style("select a from lanes")
    query_path.write_text("SELECT a FROM lanes WHERE b = '{{database}}'\n")

    synced_dir = run_cli("sync-folder", work_dir)
    synced_model = read_tree_contents(synced_dir)[f"{TABLES_DIR}/Lanes.tmdl"].decode()
    assert (
        synced_model
        == model_text("\nSELECT a FROM lanes WHERE b = '{{database}}'\n") + "\n"
    )
    assert "n_updated = 1, n_unchanged = 1" in capsys.readouterr().out

    (tmp_path / "urls.json").write_text('{"UAT": "uat.example.test"}')
    tenant_args = "--db", "two", "--urls", str(tmp_path / "urls.json")
    for report, env in ("R", "PROD"), ("r", "UAT"):
        invalid_args = (
            synced_dir,
            str(tmp_path / "refused"),
            "--reports",
            report,
            "--env",
            env,
            *tenant_args,
        )
        assert main(["retarget-folder", *invalid_args], spark) == 1
    retargeted_dir = run_cli(
        "retarget-folder", synced_dir, "--reports", "R", "--env", "UAT", *tenant_args
    )
    expected_params = (
        b'expression url = "uat.example.test"\nexpression database = "two"\n'
    )
    assert read_tree_contents(retargeted_dir) == read_tree_contents(synced_dir) | {
        PARAMETERS_PATH: expected_params
    }

    Path(retargeted_dir, "R/queries/measures.sql").write_text(
        "SELECT missing FROM lanes"
    )
    Path(retargeted_dir, TABLES_DIR, "Cut.m").write_text(
        'Value.NativeQuery(s, "SELECT 1'
    )
    lanes_df = spark.createDataFrame(
        [(1, "one"), (2, "two"), (3, "two")], "a int, b string"
    )
    lanes_df.write.parquet(str(tmp_path / "lanes.parquet"))
    run_cli(
        "refresh-folder",
        retargeted_dir,
        "--of",
        "R",
        "--warehouse",
        tmp_path,
        "--tables",
        "lanes",
    )
    calls_df = Store(spark, tmp_path / "refresh-folder").latest().read("calls")
    assert_rows_equal(
        calls_df.selectExpr(
            "substring_index(path, '/', -1)", "rewritten", "status", "n_rows"
        ),
        [
            ("Lanes.tmdl", False, "ok", 2),
            ("_Measures.tmdl", True, "failed", None),
            ("Cut.m", False, "failed", None),
        ],
    )
