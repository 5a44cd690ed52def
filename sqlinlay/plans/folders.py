"""Jobs that read a folder of report projects and write the result to another folder.

The output tree always contains every report; those not selected for a job are copied byte for
byte. The tree's receipts are a file manifest that later runs on the same source folder reuse. A
single-report run then lists, reads and writes only that report, leaving the others unchanged in the
store. A full run reuses previously copied, unchanged files without opening them.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.lookup import LookupKeys, build_report_key
from sqlinlay.functions import paths
from sqlinlay.functions.text import normalize_newlines
from sqlinlay.operators import catalog, publishing, summaries, sync, tenants, uploads
from sqlinlay.operators.formatting import Formatter, format_queries
from sqlinlay.operators.parameters import is_parameter_file
from sqlinlay.plans.extract import record_catalog
from sqlinlay.sources import tree
from sqlinlay.sources.scratch import materialize
from sqlinlay.sources.store import Draft, Store, Version


class UnknownEnvironmentError(LookupError):
    """Raised when no URL is configured for the requested environment."""


class Project(NamedTuple):
    """A source folder's listing and loaded files. If set, ``only`` limits the reports listed."""

    folder: str
    only: LookupKeys | None
    entries: DataFrame
    queries: DataFrame
    files: DataFrame


def unpack_tables(queries: DataFrame, files: DataFrame, store: Store) -> Version:
    """Export both tables' folders and files with non-null text to the ``reports`` tree."""
    exportable = files.filter(F.col("is_dir") | F.col("text").isNotNull())
    entries = exportable.select(_export_path(), F.when(~F.col("is_dir"), F.col("text")))
    with store.commit() as draft:
        draft.export(
            "reports", entries.union(queries.select("query_path", "sql_text").dropna())
        )
    return draft


def unpack_uploads(uploaded: DataFrame, store: Store) -> Version:
    """Export the successfully transferred files in an uploads table to the ``reports`` tree."""
    with store.commit() as draft:
        draft.export(
            "reports", uploads.get_received_files(uploaded).select("path", "content")
        )
    return draft


def read_exported_report(done: Version, report: str) -> tuple[DataFrame, DataFrame]:
    """Read one report's query files and report files from the exported ``reports`` tree.

    Paths come from the tree's manifest, so no directory listing is needed.
    """
    manifest = done.receipts("reports", build_report_key(done.spark, report))
    entry_columns = {
        "path": F.rtrim("path", F.lit("/")),
        "is_dir": F.col("path").endswith("/"),
    }
    return _read_entries(
        manifest.withColumns(entry_columns), done.tree("reports", report)
    )


def extract_folder_tree(
    folder: str, store: Store, report: str | None = None
) -> Version:
    """Export the folder to the ``reports`` tree with newly extracted query files.

    Every model gets a ``queries`` folder, even if it is empty. Also writes ``catalog``,
    ``malformed_calls`` and ``name_conflicts``.
    """
    with _open_project(folder, store, report) as (draft, project):
        published, project = _publish(draft, project, report)
        written = published.filter(F.col("origin") == "written").select(
            "query_path", "sql_text"
        )
        _export_tree(draft, project, written)
    return draft


def format_folder_tree(
    folder: str,
    store: Store,
    report: str | None = None,
    formatter: Formatter | None = None,
) -> Version:
    """Export the folder to the ``reports`` tree with its query files formatted.

    Also writes ``outcomes`` per query file and ``counts`` per report.
    """
    with _open_project(folder, store, report) as (draft, project):
        formatted = format_queries(project.queries, formatter)
        outcomes = draft.write("outcomes", formatted.drop("sql_text"))
        changed = outcomes.filter(F.col("status") == "changed").select(
            "query_path", "new_sql"
        )
        _export_tree(draft, project, changed)
        draft.attach(counts=summaries.count_format_outcomes(outcomes))
    return draft


def sync_folder_tree(folder: str, store: Store, report: str | None = None) -> Version:
    """Export the synced folder to the ``reports`` tree, copying unaffected files byte for byte.

    Also writes ``outcomes`` per query file and ``counts`` per ``report_dir``.
    """
    with _open_project(folder, store, report) as (draft, project):
        outcomes = draft.write(
            "outcomes", sync.sync_queries(project.queries, project.files)
        )
        _export_tree(draft, project, sync.updates(outcomes).select("path", "new_text"))
        draft.attach(counts=summaries.count_sync_outcomes(outcomes))
    return draft


def setup_reports(
    folder: str,
    store: Store,
    report: str | None = None,
    formatter: Formatter | None = None,
) -> Version:
    """Extract, format and sync a folder of reports, and export the result to the ``reports`` tree.

    ``query_files`` records each query file's outcome. ``malformed_calls``, ``name_conflicts``
    and ``format_failures`` list the errors, and ``counts`` holds per-stage counts.
    """
    with _open_project(folder, store, report) as (draft, project):
        published, project = _publish(draft, project, report)
        normalized = published.withColumns(
            {
                "published_sql": F.col("sql_text"),
                "sql_text": normalize_newlines("sql_text"),
            }
        )
        formatted = materialize(format_queries(normalized, formatter))
        final_queries = formatted.withColumn("sql_text", F.col("new_sql"))
        outcomes = materialize(sync.sync_queries(final_queries, project.files))

        new_sql = F.when(F.col("status") == "changed", F.col("new_sql")).when(
            F.col("origin") == "written", F.col("published_sql")
        )
        new_texts = sync.updates(outcomes).select("path", "new_text")
        new_texts = new_texts.union(formatted.select("query_path", new_sql)).dropna()
        _export_tree(draft, project, new_texts)

        format_results = final_queries.select(
            "query_path", "origin", "sql_text", F.col("status").alias("format_status")
        )
        sync_results = outcomes.select(
            "query_path", F.col("status").alias("sync_status"), "path"
        )
        extracted = draft.read("catalog")
        draft.attach(
            query_files=format_results.join(sync_results, "query_path"),
            format_failures=formatted.select("query_path", "error").dropna(),
            counts=summaries.count_stage_outcomes(
                project.files, extracted, formatted, outcomes
            ),
        )
    return draft


def retarget_folder_tree(
    folder: str,
    store: Store,
    reports: DataFrame | Sequence[str],
    env: str,
    db_name: str,
    urls: Mapping[str, str],
) -> Version:
    """Export the folder to the ``reports`` tree, retargeting given reports to a tenant's database.

    ``reports`` is a sequence of names or a DataFrame with a ``report`` column, and ``urls`` maps
    each environment to its URL. Also writes ``outcomes`` per parameter file, ``unset_parameters``
    for files missing a connection parameter, and ``unknown_reports`` for names without a folder.
    """
    if env not in urls:
        raise UnknownEnvironmentError(
            f"unknown environment {env!r}; there are {sorted(urls)}"
        )
    if not isinstance(reports, DataFrame):
        reports = store.spark.createDataFrame(
            [(name,) for name in reports], "report string"
        )
    entries = tree.list_entries(store.spark, folder).withColumn(
        "report", paths.report_name("path")
    )
    with store.commit() as draft:
        report_keys = LookupKeys(reports.dropna(subset="report"), "report")
        param_entries = report_keys.select_from(entries.filter(is_parameter_file()))
        param_files = uploads.as_report_files(tree.read_files(param_entries, folder))
        outcomes = draft.write(
            "outcomes", tenants.set_connection(param_files, urls[env], db_name)
        )
        retargeted = outcomes.filter(F.col("status") == "retargeted")
        export_entries = _with_new_texts(entries, retargeted.select("path", "new_text"))
        draft.export_reports("reports", export_entries, copy_from=folder)
        report_folders = entries.filter(
            F.col("is_dir") & (F.col("path") == F.col("report"))
        )
        draft.attach(
            unset_parameters=outcomes.filter(F.col("new_text").isNull()).select(
                "path", "report"
            ),
            unknown_reports=report_keys.rows.join(
                report_folders, "report", "left_anti"
            ),
        )
    return draft


@contextmanager
def _open_project(
    folder: str, store: Store, report: str | None
) -> Iterator[tuple[Draft, Project]]:
    """Open a commit and load the folder, listing only ``report`` if the store has a copy of it."""
    tree.require_folder(store.spark, folder, report)
    with store.commit() as draft:
        report_to_list = report if draft.has_copy_of(folder, "reports") else None
        entries = tree.list_entries(store.spark, folder, report_to_list)
        selected_entries = (
            entries
            if report is None
            else entries.filter(paths.report_name("path") == report)
        )
        report_keys = build_report_key(store.spark, report_to_list)
        yield draft, Project(
            folder, report_keys, entries, *_read_entries(selected_entries, folder)
        )


def _read_entries(entries: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    files = uploads.as_report_files(
        tree.read_files(entries, folder, uploads.is_text_file())
    )
    undecoded_content = F.when(F.col("text").isNull(), F.col("content"))
    files = materialize(files.withColumn("content", undecoded_content))
    return uploads.to_query_files(files), files.select(
        "path", "report", "is_dir", "text"
    )


def _publish(
    draft: Draft, project: Project, report: str | None
) -> tuple[DataFrame, Project]:
    """Extract into the draft; return the resulting query files and the project's updated listing."""
    queries, files = project.queries, project.files
    if report is not None:
        files = catalog.get_report_files(
            materialize(catalog.look_up_reports(files, files)), files
        )
    extracted, roots = record_catalog(draft, files)
    folders = materialize(publishing.get_output_folders(extracted, roots))
    published = materialize(publishing.publish_query_files(queries, extracted, folders))
    stale_paths = (
        queries.join(published, "query_path", "left_anti")
        .select("query_path")
        .toDF("path")
    )
    queries_folders = publishing.queries_folders(folders).select(
        "path", F.lit(True).alias("is_dir")
    )
    retained = project.entries.join(stale_paths, "path", "left_anti")
    return published, project._replace(
        entries=retained.join(queries_folders, ["path", "is_dir"], "full")
    )


def _export_tree(draft: Draft, project: Project, new_texts: DataFrame) -> None:
    export_entries = _with_new_texts(project.entries, new_texts)
    draft.export_reports(
        "reports", export_entries, project.only, copy_from=project.folder
    )


def _with_new_texts(entries: DataFrame, new_texts: DataFrame) -> DataFrame:
    """Build export rows that write ``new_texts`` (path, text) and copy all other entries."""
    updates = new_texts.toDF("path", "new_text").withColumn("is_dir", F.lit(False))
    merged = entries.select("path", "is_dir", "stamp").join(
        updates, ["path", "is_dir"], "full"
    )
    is_rewritten = F.col("new_text").isNotNull().alias("rewritten")
    return merged.select(_export_path(), "new_text", is_rewritten, "stamp")


def _export_path() -> Column:
    return F.concat("path", F.when(F.col("is_dir"), "/").otherwise(""))
