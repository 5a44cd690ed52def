"""Jobs that extract the catalog from model files and publish it as query files."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.lookup import LookupKeys
from sqlinlay.functions import paths
from sqlinlay.operators import catalog, layout, lineage, publishing
from sqlinlay.operators.calls import extract_calls, malformed_calls
from sqlinlay.operators.counting import count_with_total, marks, count_rows_by_key
from sqlinlay.operators.events import diff_catalogs
from sqlinlay.plans.ingest import record_events, to_initial_files
from sqlinlay.sources.scratch import materialize, materialize_concurrently
from sqlinlay.sources.store import Draft, Store, Version
from sqlinlay.sources.tables import select_report


def extract_catalog(
    files: DataFrame, store: Store, report: str | None = None
) -> Version:
    """Rebuild the ``catalog`` table, either in full or for a single report.

    Also writes this run's ``malformed_calls``, ``name_conflicts`` and ``counts`` per root.
    """
    [files] = select_report(report, files)
    with store.commit() as draft:
        reports = None if report is None else files.select("report").distinct()
        extracted, roots = record_catalog(draft, files, reports)
        query_flags = marks(extracted, "root", n_queries=F.lit(True))
        draft.attach(counts=count_with_total("root", marks(roots, "root"), query_flags))
    return draft


def extract_named_reports(
    report_names: DataFrame | str, files: DataFrame, store: Store
) -> Version:
    """Overwrite the given reports' ``catalog`` rows and write a summary of each to ``reports``.

    ``report_names`` is either a single report, which must exist, or a DataFrame with a ``report``
    column, in which case unknown names get an ``error``. A requested report without a model folder
    is treated as its own root.
    """
    if isinstance(report_names, str):
        [files] = select_report(report_names, files)
        report_names = files
    with store.commit() as draft:
        reports = materialize(catalog.look_up_reports(report_names, files))
        report_files = catalog.get_report_files(reports, files)
        extracted, roots = record_catalog(
            draft, report_files, reports.filter("found").select("report")
        )
        file_name_counts = extracted.groupBy(
            "report", "report_dir", "query_file"
        ).count()
        conflicts = file_name_counts.filter(F.col("count") > 1)
        counts = count_rows_by_key(
            "report", n_roots=roots, n_queries=extracted, n_conflicts=conflicts
        )
        error = F.when(~F.col("found"), "unknown report")
        summary = (
            reports.join(counts, "report", "left").fillna(0).withColumn("error", error)
        )
        draft.attach(reports=summary)
    return draft


def record_catalog(
    draft: Draft, files: DataFrame, reports: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Extract ``files`` and overwrite the ``catalog`` rows for ``reports``, or all rows if None.

    Returns the new rows and the outermost roots. Extraction problems are written to
    ``malformed_calls`` and ``name_conflicts``.
    """
    calls, roots = _extract_calls_and_roots(files)
    reads = _filter_reads(calls)
    extracted = catalog.with_sql_text(catalog.select_catalog_reads(reads, roots), reads)
    if reports is None:
        extracted = draft.write("catalog", extracted, by=["report"])
    else:
        extracted = draft.replace_groups("catalog", extracted, reports)
    draft.attach(
        malformed_calls=malformed_calls(calls),
        name_conflicts=catalog.find_conflicting_queries(extracted),
    )
    return extracted, roots


def init_catalog(files: DataFrame, store: Store) -> Version:
    """Store ``files`` and their ``catalog`` as the initial state for :func:`update_catalog`."""
    with store.commit() as draft:
        extracted = catalog.extract_catalog(files)
        draft.attach(files=to_initial_files(files), catalog=extracted, by=["report"])
    return draft


def update_catalog(events: DataFrame, store: Store) -> Version:
    """Apply file events to ``files`` and re-extract only the affected reports.

    The resulting ``catalog`` matches a full rebuild. ``changes`` holds the diff against the
    previous version.
    """
    with store.commit() as draft:
        report_keys = LookupKeys(record_events(draft, events), "report")
        old_catalog = draft.read("catalog", report_keys)
        report_files = materialize(draft.read("files", report_keys))
        new_catalog = draft.replace_groups(
            "catalog", catalog.extract_catalog(report_files), report_keys.rows
        )
        draft.attach(changes=diff_catalogs(old_catalog, new_catalog))
    return draft


def publish_query_files(
    queries: DataFrame, files: DataFrame, store: Store, report: str | None = None
) -> Version:
    """Extract queries and write the resulting files to the ``query_files`` table and tree.

    The tree contains all ``queries_folders`` and every readable file, whether kept or newly
    written, but no stale files. ``held_back`` lists the folders that keep their old files because
    of name conflicts. If ``report`` is given, delegates to :func:`publish_named_reports`.
    """
    if report is not None:
        return publish_named_reports(report, queries, files, store)
    with store.commit() as draft:
        _write_query_files(draft, queries, files)
        _export_query_files(draft)
    return draft


def publish_named_reports(
    report_names: DataFrame | str, queries: DataFrame, files: DataFrame, store: Store
) -> Version:
    """Publish query files for the given reports, specified as in :func:`extract_named_reports`.

    Other reports keep their stored state and are not read; in a new store they are initialized
    from ``queries``. ``changes`` lists the files that were added, changed or removed, and
    ``unknown_reports`` lists the names that match no report.
    """
    report_queries = queries
    if isinstance(report_names, str):
        [files] = select_report(report_names, files)
        # If the report is itself a named model, its queries are in a top-level sibling folder.
        is_model = report_names.endswith(paths.NAMED_MODEL_SUFFIX)
        top_level_names = (
            [report_names, paths.QUERIES_FOLDER] if is_model else [report_names]
        )
        report_names = files
        report_queries = queries.filter(F.col("report").isin(top_level_names))
    with store.commit() as draft:
        reports = materialize(catalog.look_up_reports(report_names, files))
        unknown_reports = reports.filter(~F.col("found")).select("report")
        draft.attach(
            unknown_reports=unknown_reports.withColumn("error", F.lit("unknown report"))
        )
        if not draft.has("query_files"):
            draft.attach(
                query_files=publishing.mark_query_files_kept(queries), by=["report"]
            )
        report_keys = LookupKeys(reports.filter("found"), "report")
        _publish_reports(
            draft, report_keys, catalog.get_report_files(reports, files), report_queries
        )
    return draft


def publish_changed_reports(
    events: DataFrame, queries: DataFrame, files: DataFrame, store: Store
) -> Version:
    """Apply file events and republish only the affected reports.

    A new store is initialized with a full :func:`publish_query_files` of ``queries`` and
    ``files``; later runs read neither input. ``changes`` lists the query files that the events
    added, changed or removed.
    """
    with store.commit() as draft:
        if not draft.has("files"):
            draft.attach(files=to_initial_files(files), by=["report"])
            _write_query_files(draft, queries, files)
        changed_reports = record_events(draft, events).select("report")
        # Top-level named models share one queries folder, so they must be published together.
        is_model = F.col("report").endswith(paths.NAMED_MODEL_SUFFIX)
        if not changed_reports.filter(is_model).isEmpty():
            changed_reports = changed_reports.union(
                draft.read("files").filter(is_model).select("report")
            )
        report_keys = LookupKeys(changed_reports, "report")
        _publish_reports(
            draft, report_keys, materialize(draft.read("files", report_keys))
        )
    return draft


def update_source_reach(extracted: DataFrame, batch_id: str, store: Store) -> Version:
    """Merge new catalog rows into ``summaries``, which has one bounded-size row per source.

    Earlier batches are not reread. Idempotent: an already processed ``batch_id`` is a no-op.
    """
    latest = store.latest()
    batch_row = store.spark.sql("SELECT :name AS batch", {"name": batch_id})
    if (
        latest.has("batches")
        and not latest.read("batches").intersect(batch_row).isEmpty()
    ):
        return latest
    summaries = lineage.build_reach_summaries(extracted)
    with store.commit() as draft:
        if draft.has("summaries"):
            summaries = lineage.combine_summaries(
                draft.read("summaries").union(summaries)
            )
        draft.write("summaries", summaries)
        draft.append("batches", batch_row, by=["batch"])
    return draft


def _extract_calls_and_roots(files: DataFrame) -> list[DataFrame]:
    """Return the calls, parsed in one pass, and outermost roots. Only reads are fingerprinted."""
    calls = extract_calls(files).drop("placeholders")
    fingerprinted = calls.withColumn("fingerprint", catalog.fingerprint())
    return materialize_concurrently(fingerprinted, layout.find_outermost_roots(files))


def _filter_reads(calls: DataFrame) -> DataFrame:
    return calls.dropna(subset="fingerprint").drop("error")


def _extract_catalog_and_folders(
    draft: Draft, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the catalog and output folders, writing folders with conflicts to ``held_back``."""
    calls, roots = _extract_calls_and_roots(files)
    reads = _filter_reads(calls)
    catalog_reads = materialize(catalog.select_catalog_reads(reads, roots))
    folders = materialize(publishing.get_output_folders(catalog_reads, roots))
    draft.attach(held_back=folders.filter(F.col("n_conflicts") > 0))
    return catalog.with_sql_text(catalog_reads, reads), folders


def _write_query_files(draft: Draft, queries: DataFrame, files: DataFrame) -> None:
    extracted, folders = _extract_catalog_and_folders(draft, files)
    draft.attach(
        query_files=publishing.publish_query_files(queries, extracted, folders),
        queries_folders=publishing.queries_folders(folders),
        by=["report"],
    )


def _publish_reports(
    draft: Draft,
    report_keys: LookupKeys,
    files: DataFrame,
    queries: DataFrame | None = None,
) -> None:
    """Rebuild these reports' folders from ``files`` and ``queries`` (default: stored queries)."""
    extracted, folders = _extract_catalog_and_folders(draft, files)
    queries_folders = publishing.queries_folders(folders)
    key_sources = [queries_folders, draft.read("query_files", report_keys)]
    key_sources += [] if queries is None else [report_keys.select_from(queries)]
    key_columns = "report", "report_dir"
    folder_keys = LookupKeys(
        reduce(DataFrame.union, (df.select(*key_columns) for df in key_sources)),
        *key_columns
    )

    old_queries = draft.read("query_files", folder_keys)
    input_queries = old_queries if queries is None else folder_keys.select_from(queries)
    new_queries = publishing.publish_query_files(input_queries, extracted, folders)
    new_queries = draft.replace_groups(
        "query_files", new_queries, folder_keys.rows, by=["report"]
    )
    draft.replace_groups(
        "queries_folders", queries_folders, folder_keys.rows, by=["report"]
    )
    draft.attach(changes=publishing.diff_query_files(old_queries, new_queries))
    is_exported = "query_files" in draft.tree_names()
    _export_query_files(
        draft, LookupKeys(folder_keys.rows, "report") if is_exported else None
    )


def _export_query_files(draft: Draft, report_keys: LookupKeys | None = None) -> None:
    draft.flush()
    readable_files = (
        draft.read("query_files", report_keys).select("query_path", "sql_text").dropna()
    )
    folders = draft.read("queries_folders", report_keys).select(
        F.concat("path", F.lit("/")), F.lit(None)
    )
    draft.export_reports("query_files", readable_files.union(folders), report_keys)
