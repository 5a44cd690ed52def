"""Jobs that update the stored report files from uploads and the file event feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlinlay.functions import paths
from sqlinlay.operators import uploads
from sqlinlay.operators.events import EVENT_ORDER, events_to_files
from sqlinlay.operators.layout import model_files
from sqlinlay.plans.incremental import upsert_latest
from sqlinlay.sources.store import Draft, Store, Version


def merge_uploads(files: DataFrame, uploaded: DataFrame, store: Store) -> Version:
    """Merge uploads into ``files`` and write ``model_files`` with each file's ``action``.

    Also writes the ``deleted`` and ``failed_transfers`` tables.
    """
    retained = uploads.merge_uploads(files, uploaded).filter(
        F.col("action") != "deleted"
    )
    file_columns = {"report": paths.report_name("path"), "is_dir": F.lit(False)}
    with store.commit() as draft:
        merged = draft.write("model_files", retained.withColumns(file_columns))
        draft.attach(
            deleted=model_files(files).select("path").join(merged, "path", "left_anti"),
            failed_transfers=uploads.failed_transfers(uploaded),
        )
    return draft


def apply_file_events(files: DataFrame, events: DataFrame, store: Store) -> Version:
    """Apply a batch of events to the ``files`` table. The ``files`` argument seeds a new store."""
    with store.commit() as draft:
        if not draft.has("files"):
            draft.write("files", to_initial_files(files), by=["path"])
        record_events(draft, events)
    return draft


def to_initial_files(files: DataFrame) -> DataFrame:
    """Convert report files to the initial ``files`` snapshot, with a null ``event_id``."""
    null_event_id = F.lit(None).cast("long").alias("event_id")
    return files.select(
        "path", "report", "is_dir", "text", "modified_at", null_event_id
    )


def record_events(draft: Draft, events: DataFrame) -> DataFrame:
    """Apply the events that are now the latest for their path to ``files``, and return them.

    ``last_events`` keeps deletes as tombstones, so a late-arriving older save cannot restore a
    deleted file.
    """
    latest_events = upsert_latest(draft, "last_events", events, ["path"], EVENT_ORDER)
    draft.upsert(
        "files",
        events_to_files(latest_events),
        ["report", "path"],
        delete_if="is_delete",
    )
    return latest_events
