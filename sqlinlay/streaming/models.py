"""Streaming jobs over model files: the query catalog, the call index and SQL change alerts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.lookup import LookupKeys
from sqlinlay.functions import paths
from sqlinlay.operators import catalog, events, layout, uploads
from sqlinlay.operators.calls import extract_calls, malformed_calls
from sqlinlay.plans.incremental import upsert_latest, append_new_rows, min_value
from sqlinlay.sources.scratch import materialize
from sqlinlay.sources.store import Draft, Store
from sqlinlay.streaming.runner import StreamJob


def upload_catalog(uploaded: DataFrame, store: Store) -> StreamJob:
    """Maintain ``catalog``, ``failed_transfers`` and ``malformed_calls`` as files are uploaded.

    Each file is parsed once, into ``reads``. A later file can supersede a duplicate or reveal a
    root above earlier files, so each batch reruns deduplication for the queries it adds or replaces
    and for all queries in reports with a new root. This runs on ``places`` (``reads`` without the
    SQL text), so a large report's SQL is not rewritten every time one of its files arrives.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        files_df = uploads.as_report_files(uploads.get_received_files(batch_df))
        uploaded_paths_df = files_df.select("path")
        calls_df = materialize(extract_calls(files_df))
        new_roots_df = append_new_rows(
            draft, "roots", layout.find_all_roots(files_df).select("root"), "root"
        )

        affected_dfs = []
        if draft.has("reads"):
            report_keys = LookupKeys(
                new_roots_df.withColumn("report", paths.report_name("root")), "report"
            )
            affected_dfs += [
                draft.read("places", report_keys),
                draft.read("reads", LookupKeys(uploaded_paths_df, "path")),
            ]
        reads_df = catalog.fingerprint_read_queries(calls_df).withColumn(
            "report", paths.report_name("path")
        )
        locations_df = draft.replace_groups("reads", reads_df, uploaded_paths_df).drop(
            "sql_text"
        )
        draft.replace_groups(
            "places", locations_df, files_df.select("report", "path"), by=["report"]
        )

        affected_dfs = (
            df.select("report", "fingerprint") for df in (*affected_dfs, locations_df)
        )
        fingerprint_keys = LookupKeys(
            reduce(DataFrame.union, affected_dfs), "report", "fingerprint"
        )
        candidates_df = materialize(draft.read("places", fingerprint_keys))
        ancestor_keys = LookupKeys(
            candidates_df.withColumn("root", F.explode(paths.ancestors("path"))), "root"
        )
        with_root_df = layout.with_root(
            candidates_df, draft.read("roots", ancestor_keys)
        ).dropna(subset="root")
        deduped_df = materialize(catalog.deduplicate(with_root_df, carried=()))
        catalog_df = catalog.with_sql_text(
            deduped_df, draft.read("reads", LookupKeys(deduped_df, "path"))
        )
        draft.replace_groups("catalog", catalog_df, fingerprint_keys.rows)
        draft.replace_groups(
            "malformed_calls", malformed_calls(calls_df), uploaded_paths_df
        )
        draft.upsert("failed_transfers", uploads.failed_transfers(batch_df), ["path"])

    return StreamJob(uploaded, store, process_batch)


def call_index(feed: DataFrame, store: Store) -> StreamJob:
    """Maintain ``calls``: the calls in the latest version of each non-deleted model file."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        latest_df = upsert_latest(
            draft, "last_events", batch_df, ["path"], events.EVENT_ORDER
        )
        calls_df = extract_calls(events.events_to_files(latest_df), "event_id").drop(
            "placeholders"
        )
        draft.replace_groups("calls", calls_df, latest_df.select("path"))

    return StreamJob(feed, store, process_batch)


def model_sql_changes(feed: DataFrame, files: DataFrame, store: Store) -> StreamJob:
    """Maintain ``alerts``: the events that change a model file's SQL, ignoring formatting.

    A late-arriving event can trigger or retract the next event's alert. For the paths in a batch,
    all events from its earliest new event onward are compared again using the hashes in ``states``.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        if not draft.has("stored_states"):
            draft.write(
                "stored_states", events.get_stored_sql_states(files), by=["path"]
            )
        new_states_df = append_new_rows(
            draft,
            "states",
            events.get_event_sql_states(batch_df),
            "event_id",
            by=["path"],
        )
        path_keys = LookupKeys(new_states_df, "path")
        stored_df = draft.read("stored_states", path_keys)
        history_df = draft.read("states", path_keys).unionByName(
            stored_df, allowMissingColumns=True
        )
        is_recent = F.coalesce(
            F.col("event_at") >= min_value(new_states_df, "event_at"), F.lit(False)
        )
        history_df = materialize(history_df.withColumn("recent", is_recent))
        recent_df = history_df.filter("recent")
        baseline_df = events.get_latest_events(history_df.filter(~F.col("recent")))
        changes_df = events.sql_changes(recent_df, baseline_df.select("path", "forms"))
        alerts_df = changes_df.drop("old_forms", "forms")
        event_keys_df = recent_df.select("path", "event_id")
        draft.replace_groups("alerts", alerts_df, event_keys_df, by=["path"])

    return StreamJob(feed, store, process_batch)
