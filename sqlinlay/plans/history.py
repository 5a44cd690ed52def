"""Jobs that maintain the revision history of query files and restore them to a point in time."""

from datetime import datetime

from pyspark.sql import DataFrame

from sqlinlay.distributed.lookup import LookupKeys
from sqlinlay.operators import revisions
from sqlinlay.plans.incremental import append_new_rows
from sqlinlay.sources.store import Store, Version
from sqlinlay.sources.tables import select_report


def merge_revision_history(batch: DataFrame, store: Store) -> Version:
    """Append a batch to the ``revisions`` log and rebuild ``history`` for the affected files.

    The full log is kept because a late-arriving revision can turn a previously deduplicated
    revision into a distinct version.
    """
    with store.commit() as draft:
        is_first_batch = not draft.has("revisions")
        revision_log = append_new_rows(
            draft, "revisions", batch, "revision_id", by=["query_path"]
        )
        affected_paths = revision_log.select("query_path").distinct()
        if not is_first_batch:
            revision_log = draft.read(
                "revisions", LookupKeys(affected_paths, "query_path")
            )
        draft.replace_groups(
            "history", revisions.query_history(revision_log), affected_paths
        )
    return draft


def restore_queries(
    queries: DataFrame,
    revision_log: DataFrame,
    as_of: datetime,
    store: Store,
    report: str | None = None,
) -> Version:
    """Write the query files as of a UTC timestamp to the ``query_files`` table and tree."""
    queries, revision_log = select_report(report, queries, revision_log)
    with store.commit() as draft:
        restored = draft.write(
            "query_files", revisions.restore_queries(queries, revision_log, as_of)
        )
        draft.export("query_files", restored.select("query_path", "sql_text").dropna())
    return draft
