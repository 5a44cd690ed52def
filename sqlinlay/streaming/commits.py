"""Streaming jobs over query file commits: formatting, sync, sessionization and validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.lookup import LookupKeys
from sqlinlay.distributed.skew import salted_join
from sqlinlay.operators import formatting, layout, matching, revisions, runs, sync
from sqlinlay.operators.calls import filter_files_with_calls
from sqlinlay.operators.revisions import REVISION_ORDER
from sqlinlay.operators.uploads import with_query_location
from sqlinlay.plans.incremental import upsert_latest, append_new_rows, min_value
from sqlinlay.sources.scratch import materialize
from sqlinlay.sources.store import Draft, Store
from sqlinlay.streaming.runner import StreamJob


def format_edits(
    feed: DataFrame, store: Store, formatter: formatting.Formatter | None = None
) -> StreamJob:
    """Format each non-delete revision once into ``formatted``, recording errors in ``failures``."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        outcomes_df = formatting.format_queries(batch_df, formatter).drop("sql_text")
        written_df = draft.upsert("formatted", outcomes_df, ["revision_id"])
        failed_df = written_df.filter(F.col("status") == "failed")
        draft.upsert("failures", failed_df.drop("status", "new_sql"), ["revision_id"])

    edits_df = feed.filter(~F.col("is_delete")).select(
        "revision_id", "query_path", "sql_text"
    )
    return StreamJob(edits_df.dropDuplicates(["revision_id"]), store, process_batch)


def sync_edits(
    feed: DataFrame, queries: DataFrame, files: DataFrame, store: Store
) -> StreamJob:
    """Maintain the sync ``outcomes`` and ``patched_models`` tables for the current query files.

    The models are static, so the first batch stores and indexes them and runs a full sync. Later
    batches read neither input table and sync only the revised files, plus any other query files
    linked to the same model files. Patches are always applied to the stored model text, and are
    retracted when they no longer apply.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        latest_df = upsert_latest(
            draft, "last_revisions", batch_df, ["query_path"], REVISION_ORDER
        )
        if draft.has("links"):
            _run_incremental_sync(draft, latest_df)
        else:
            _run_full_sync(draft, revisions.apply_revisions(queries, latest_df), files)

    return StreamJob(feed, store, process_batch)


def edit_sessions(feed: DataFrame, store: Store) -> StreamJob:
    """Maintain the ``sessions`` table of edit sessions per author and report.

    A late-arriving commit can extend a session or merge two. For each author and report in a batch,
    sessions ending within the session gap of its earliest new commit, or later, are recomputed.
    """
    keys = ["author_id", "report"]

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_commits_df = append_new_rows(
            draft, "commits", batch_df, "revision_id", by=keys
        )
        if not draft.has("sessions"):
            draft.write("sessions", revisions.sessionize_edits(new_commits_df), by=keys)
            return
        is_affected = F.col("last_at") >= min_value(
            new_commits_df, F.col("committed_at") - revisions.SESSION_GAP
        )
        affected_keys = LookupKeys(new_commits_df, *keys)
        reopened_df = (
            draft.read("sessions", affected_keys)
            .filter(is_affected)
            .select(*keys, "first_at")
        )
        candidate_starts_df = reopened_df.union(
            new_commits_df.select(*keys, "committed_at")
        )
        starts_df = materialize(
            candidate_starts_df.groupBy(keys).agg(F.min("first_at").alias("start"))
        )
        is_recent = F.col("committed_at") >= min_value(starts_df, "start")
        recent_df = draft.read("commits", affected_keys).filter(is_recent)
        commits_df = salted_join(recent_df, starts_df, keys, by="revision_id")
        sessions_df = revisions.sessionize_edits(
            commits_df.filter("committed_at >= start")
        )
        draft.replace_groups("sessions", sessions_df, reopened_df)

    authored_df = feed.dropna(subset="author_id")
    projected_df = authored_df.select(
        "revision_id", "author_id", "report", "query_path", "committed_at"
    )
    return StreamJob(projected_df, store, process_batch)


def edit_validation(
    revision_feed: DataFrame, run_feed: DataFrame, store: Store
) -> StreamJob:
    """Maintain ``verdicts``: the outcome of the first refresh after each non-delete revision.

    A stream-stream join could emit an unvalidated edit only after the watermark passed, and could
    never retract it. Instead, both feeds are appended to tables. For the files in a batch, edits
    are revalidated starting from one day before the batch's earliest row.
    """
    edits_df = revision_feed.filter(~F.col("is_delete")).select(
        "query_path", *REVISION_ORDER
    )
    runs_df = runs.filter_completed_runs(run_feed).select(
        "query_path", *runs.RUN_ORDER, "outcome"
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_edits_df, new_runs_df = (
            batch_df.select(df.columns).dropna() for df in (edits_df, runs_df)
        )
        new_edits_df = append_new_rows(
            draft, "edits", new_edits_df, "revision_id", by=["query_path"]
        )
        new_runs_df = append_new_rows(
            draft, "checks", new_runs_df, "run_id", by=["query_path"]
        )
        affected_keys = LookupKeys(
            new_edits_df.unionByName(new_runs_df, allowMissingColumns=True),
            "query_path",
        )
        cutoff = min_value(
            batch_df, F.coalesce("committed_at", "started_at") - runs.VALIDATION_WINDOW
        )
        verdicts_df = runs.validate_edits(
            draft.read("edits", affected_keys).filter(F.col("committed_at") >= cutoff),
            draft.read("checks", affected_keys).filter(F.col("started_at") >= cutoff),
        )
        draft.upsert(
            "verdicts", verdicts_df, ["query_path", "revision_id"], by=["query_path"]
        )

    return StreamJob(
        edits_df.unionByName(runs_df, allowMissingColumns=True), store, process_batch
    )


def _run_full_sync(draft: Draft, queries: DataFrame, files: DataFrame) -> None:
    current_df = draft.write("query_files", queries, by=["query_path"])
    model_dirs_df = draft.write(
        "model_dirs", layout.model_dirs(files), by=["report_dir"]
    )
    index_df = matching.build_model_index(files, model_dirs_df)
    index_df = draft.write("model_index", index_df, by=["report_dir", "handle"])
    links_df = materialize(matching.link_to_index(current_df, index_df, model_dirs_df))
    outcomes_df = draft.write(
        "outcomes",
        _compute_sync_outcomes(links_df, current_df, files),
        by=["query_path"],
    )
    draft.attach(
        model_files=filter_files_with_calls(files).select("path", "is_dir", "text"),
        links=links_df.dropna(subset="path"),
        patched_models=sync.updates(outcomes_df),
        by=["path"],
    )


def _run_incremental_sync(draft: Draft, latest_df: DataFrame) -> None:
    """Resync the revised query files and any others linked to the same model files.

    A query file's path determines its target model file, so a revision never changes the target.
    """
    revised_df = with_query_location(latest_df)
    lookup_keys_df = revised_df.withColumn("handle", F.explode(matching.lookup_keys()))
    index_df = materialize(
        draft.read("model_index", LookupKeys(lookup_keys_df, "report_dir", "handle"))
    )
    matches_df = matching.with_model_match(
        revised_df.select("query_path", "report_dir", "query_file"), index_df
    )
    model_keys = LookupKeys(matches_df.dropna(subset="path"), "path")

    upserts_df = revised_df.filter(~F.col("is_delete"))
    model_dirs_df = draft.read("model_dirs", LookupKeys(upserts_df, "report_dir"))
    other_links_df = draft.read("links", model_keys).join(
        latest_df, "query_path", "left_anti"
    )
    links_df = materialize(
        matching.link_to_index(upserts_df, index_df, model_dirs_df).unionByName(
            other_links_df
        )
    )
    stored_df = draft.read("query_files", LookupKeys(links_df, "query_path"))
    current_df = stored_df.join(latest_df, "query_path", "left_anti").union(
        upserts_df.select(stored_df.columns)
    )
    outcomes_df = _compute_sync_outcomes(
        links_df, current_df, draft.read("model_files", model_keys)
    )

    synced_paths_df = latest_df.select("query_path").union(
        links_df.select("query_path")
    )
    outcomes_df = draft.replace_groups("outcomes", outcomes_df, synced_paths_df)
    draft.replace_groups("patched_models", sync.updates(outcomes_df), model_keys.rows)
    draft.replace_groups("links", links_df.dropna(subset="path"), model_keys.rows)
    draft.replace_groups(
        "query_files",
        upserts_df.select(stored_df.columns),
        latest_df.select("query_path"),
    )


def _compute_sync_outcomes(
    links_df: DataFrame, queries: DataFrame, files: DataFrame
) -> DataFrame:
    revision_ids_df = queries.select("query_path", "revision_id")
    return sync.sync_links(links_df, queries, files).join(revision_ids_df, "query_path")
