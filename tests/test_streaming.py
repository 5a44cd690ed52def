"""Tests that streaming jobs reach the same state regardless of batching, ordering or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sqlinlay.cli import STREAM_BUILDERS
from sqlinlay.sources.buckets import MIN_BUCKETS
from sqlinlay.sources.storage import Folder
from sqlinlay.sources.tables import Tables
from sqlinlay.streaming.models import call_index
from sqlinlay.streaming.runner import StreamJob
from tests.support import assert_rows_equal

FEED_TIME_COLUMNS = {
    "upload_files": "uploaded_at",
    "file_events": "event_at",
    "query_revisions": "committed_at",
    "refresh_runs": "started_at",
    "deploy_targets": "requested_at",
}
N_PARTS = 3

# Job name -> (brute-force reference method, output table, columns to compare).
STREAM_OUTPUTS = {
    "catalog": ("stream_upload_catalog", "catalog", "*"),
    "calls": ("stream_call_index", "calls", "*"),
    "alerts": ("stream_model_sql_changes", "alerts", "*"),
    "format": (
        "stream_format_edits",
        "formatted",
        "revision_id query_path status new_sql",
    ),
    "sync": (
        "stream_sync_edits",
        "outcomes",
        "query_path revision_id path status new_text",
    ),
    "sessions": ("stream_edit_sessions", "sessions", "*"),
    "validation": ("stream_edit_validation", "verdicts", "*"),
    "retarget": (
        "stream_retarget_requests",
        "parameter_files",
        "env db_name path target_id status new_text",
    ),
    "failures": ("stream_refresh_failures", "hours", "*"),
}


@pytest.fixture
def inbox(data_dir, tmp_path):
    """Create an input directory with the static tables and an empty folder for each feed."""
    input_dir = tmp_path / "inbox"
    for name in FEED_TIME_COLUMNS:
        (input_dir / f"{name}.parquet").mkdir(parents=True)
    for name in ("report_files", "query_files"):
        (input_dir / f"{name}.parquet").symlink_to(Path(data_dir, f"{name}.parquet"))
    return input_dir


def write_feed_batch(data_dir, input_dir, part, disorder=100.0, n_parts=N_PARTS):
    """Write one batch per feed, delaying rows by up to ``disorder`` times the feed's row count."""
    for name, time_col in FEED_TIME_COLUMNS.items():
        table, rng = pq.read_table(f"{data_dir}/{name}.parquet").sort_by(
            time_col
        ), random.Random(5)
        n_rows = len(table)
        arrival_order = sorted(
            range(n_rows), key=lambda i: i + rng.random() * disorder * n_rows
        )
        batch = table.take(
            arrival_order[part * n_rows // n_parts : (part + 1) * n_rows // n_parts]
        )
        pq.write_table(batch, input_dir / f"{name}.parquet/{part}.parquet")


@pytest.mark.parametrize("job", STREAM_OUTPUTS)
def test_handles_out_of_order_batches_and_restarts(
    spark, data_dir, expected, inbox, store, monkeypatch, job
):
    def run_stream():
        return STREAM_BUILDERS[job](Tables(spark, str(inbox)), store).catch_up()

    def commit_then_fail(*args, original_commit=StreamJob._commit):
        original_commit(*args)
        raise InterruptedError

    # The first batch is committed, but the stream fails before checkpointing it, so it is replayed.
    write_feed_batch(data_dir, inbox, 0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamJob, "_commit", commit_then_fail)
        run_stream()
    write_feed_batch(data_dir, inbox, 1)
    run_stream()
    write_feed_batch(data_dir, inbox, 2)
    snapshot = run_stream()

    reference_method, table, columns = STREAM_OUTPUTS[job]
    expected_rows = list(getattr(expected, reference_method)())
    assert_rows_equal(snapshot.read(table).select(*columns.split()), expected_rows)
    if job == "sync":
        expected_patches = [
            (path, new_text) for _, _, path, _, new_text in expected_rows if new_text
        ]
        assert_rows_equal(
            snapshot.read("patched_models").select("path", "new_text"), expected_patches
        )
    if job == "format":
        expected_failures = [row[:1] for row in expected_rows if row[2] == "failed"]
        assert_rows_equal(
            snapshot.read("failures").select("revision_id"), expected_failures
        )


@pytest.mark.parametrize("job", ["alerts", "sessions", "validation"])
def test_slightly_late_rows_update_recent_results(
    spark, data_dir, expected, inbox, store, job
):
    for part in range(N_PARTS):
        write_feed_batch(data_dir, inbox, part, disorder=0.15)
        snapshot = STREAM_BUILDERS[job](Tables(spark, str(inbox)), store).catch_up()
    reference_method, table, _ = STREAM_OUTPUTS[job]
    assert_rows_equal(snapshot.read(table), getattr(expected, reference_method)())


def test_many_small_batches_leave_one_folder_per_bucket(
    spark, data_dir, expected, inbox, store
):
    n_parts = MIN_BUCKETS + 3
    for part in range(n_parts):
        write_feed_batch(data_dir, inbox, part, n_parts=n_parts)
    feed = Tables(spark, str(inbox)).feed("file_events", files_per_batch=1)
    snapshot = call_index(feed, store).catch_up()
    assert_rows_equal(snapshot.read("calls"), expected.stream_call_index())
    assert len(snapshot.folders("calls")) == MIN_BUCKETS


def test_batch_that_fails_before_commit_is_reprocessed(
    spark, data_dir, expected, store, monkeypatch
):
    job = STREAM_BUILDERS["calls"](Tables(spark, data_dir), store)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "write_text", lambda *_: 1 / 0)
        job.catch_up()
    assert not store.latest().table_names()
    assert_rows_equal(job.catch_up().read("calls"), expected.stream_call_index())


def test_sync_processes_existing_files_before_any_revision_arrives(
    spark, expected, inbox, store
):
    snapshot = STREAM_BUILDERS["sync"](Tables(spark, str(inbox)), store).catch_up()
    outcomes_df = snapshot.read("outcomes").drop("report", "revision_id")
    assert_rows_equal(outcomes_df, expected.sync_queries())
