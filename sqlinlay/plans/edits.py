"""Jobs that run after an edit to format query files and sync them into the models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlinlay.operators import formatting, lineage, sync
from sqlinlay.operators.summaries import count_format_outcomes, count_sync_outcomes
from sqlinlay.sources.scratch import materialize
from sqlinlay.sources.store import Store, Version
from sqlinlay.sources.tables import select_report


def format_queries(
    queries: DataFrame,
    store: Store,
    report: str | None = None,
    formatter: formatting.Formatter | None = None,
) -> Version:
    """Format query files and export only the changed ones to the ``query_files`` tree.

    Also writes per-file ``outcomes``, ``failures`` and per-report ``counts``.
    """
    [queries] = select_report(report, queries)
    formatted = formatting.format_queries(queries, formatter)
    with store.commit() as draft:
        outcomes = draft.write(
            "outcomes",
            formatted.select("query_path", "report", "status", "new_sql", "error"),
        )
        changed = outcomes.filter(F.col("status") == "changed")
        draft.export("query_files", changed.select("query_path", "new_sql"))
        draft.attach(
            failures=outcomes.filter(F.col("status") == "failed").select(
                "query_path", "error"
            ),
            counts=count_format_outcomes(outcomes),
        )
    return draft


def sync_queries(
    queries: DataFrame, files: DataFrame, store: Store, report: str | None = None
) -> Version:
    """Sync queries into the models and export only the updated files to the ``model_files`` tree.

    Also writes ``outcomes`` per query file and ``counts`` per ``report_dir``.
    """
    queries, files = select_report(report, queries, files)
    with store.commit() as draft:
        outcomes = draft.write("outcomes", sync.sync_queries(queries, files))
        draft.export("model_files", sync.updates(outcomes).select("path", "new_text"))
        draft.attach(counts=count_sync_outcomes(outcomes))
    return draft


def write_synced_models(queries: DataFrame, files: DataFrame, store: Store) -> Version:
    """Sync, write all model files to the ``model_files`` table and export the rewritten ones."""
    with store.commit() as draft:
        updated = sync.updates(sync.sync_queries(queries, files))
        merged = draft.write("model_files", sync.apply_updates(files, updated))
        draft.export("model_files", merged.filter("rewritten").select("path", "text"))
    return draft


def rename_source_tables(
    queries: DataFrame, files: DataFrame, renames: Mapping[str, str], store: Store
) -> Version:
    """Apply source table renames to the query files and sync the result into the models.

    Writes ``edits`` with each edit's sync status. Exports the edited files to the ``query_files``
    tree and the model files they update to the ``model_files`` tree.
    """
    with store.commit() as draft:
        edits = materialize(lineage.rename_sources(queries, renames))
        edited_queries = queries.join(edits, "query_path", "left").withColumn(
            "sql_text", F.coalesce("new_sql", "sql_text")
        )
        outcomes = draft.write(
            "edits", sync.sync_queries(edited_queries, files).join(edits, "query_path")
        )
        draft.export("query_files", edits.select("query_path", "new_sql"))
        draft.export("model_files", sync.updates(outcomes).select("path", "new_text"))
    return draft
