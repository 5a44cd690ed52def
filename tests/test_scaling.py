"""Tests that work grows at most linearly with batch size, request count and text length."""

import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sqlinlay.functions import formula, sql_text
from sqlinlay.operators import tenants
from sqlinlay.plans import deploy, extract, history, ingest
from sqlinlay.sources.buckets import StoredTable
from sqlinlay.sources.scratch import materialize
from sqlinlay.sources.tables import SCHEMAS
from sqlinlay.streaming import commits, models, operations
from tests.made_up import model_text
from tests.support import create_files_df, settings, shuffled_rows

PARAMETERS_TEXT = 'expression url = "a"\nexpression database = "b"'
FIXED_TIMESTAMP = datetime(2026, 1, 1)


def generate_synthetic_tables(spark, id_range):
    """Return a function that builds a synthetic table by name.

    Each id yields one report with a model, a parameter file, a query file and a row in each feed.
    """
    report = F.concat(F.lit("R"), F.md5(F.abs("id").cast("string")))
    model = F.replace(
        F.lit(model_text("SELECT 0")),
        F.lit("SELECT 0"),
        F.concat(F.lit("SELECT "), "id"),
    )
    base_exprs = dict.fromkeys(
        ["event_id", "revision_id", "target_id", "parent_id"], -F.col("id")
    ) | {
        "report": report,
        "report_dir": report,
        "path": F.concat(report, F.lit("/M.SemanticModel/t.m")),
        "query_path": F.concat(report, F.lit("/queries/t.sql")),
        "query_file": F.lit("t.sql"),
        "text": model,
        "content": model,
        "sql_text": F.concat(F.lit("SELECT "), "id"),
        "author_id": F.lit(1),
    }

    def build_table(name, **overrides):
        fields = [field.split() for field in SCHEMAS[name].split(",")]
        defaults = {
            "boolean": F.lit(False),
            "string": F.lit("x"),
            "timestamp_ntz": F.lit(FIXED_TIMESTAMP),
        }
        exprs = base_exprs | overrides
        columns = (
            exprs.get(col, defaults.get(dtype)).cast(dtype).alias(col)
            for col, dtype in fields
        )
        return spark.range(*id_range, numPartitions=1).select(*columns)

    parameters_path = F.concat(
        report, F.lit("/M.SemanticModel/definition/expressions.tmdl")
    )
    files_df = build_table("report_files").union(
        build_table("report_files", path=parameters_path, text=F.lit(PARAMETERS_TEXT))
    )
    return lambda name: materialize(
        files_df if name == "report_files" else build_table(name)
    )


def make_stream_runner(create_job, *table_names):
    def run_batch(batch, tables, store):
        job = create_job(batch, *map(tables, table_names), store)
        job._commit(job.rows)

    return run_batch


def update_catalog(batch, tables, store):
    if not store.latest().has("catalog"):
        extract.init_catalog(tables("report_files"), store)
    extract.update_catalog(batch, store)


def validate_targets(batch, tables, store):
    batch_files_df = tables("report_files").join(batch, "report", "left_semi")
    deploy.validate_targets(batch, batch_files_df, store)


def validate_edits(batch, store):
    """Build the edit validation job, pairing each edit with a successful refresh run."""
    run_cols = {"run_id": F.col("revision_id"), "started_at": F.col("committed_at")}
    return commits.edit_validation(
        batch, batch.withColumns(run_cols | {"outcome": F.lit("ok")}), store
    )


# Job name -> (input feed name, function that processes one batch of the feed).
JOBS = {
    "uploads": ("upload_files", make_stream_runner(models.upload_catalog)),
    "calls": ("file_events", make_stream_runner(models.call_index)),
    "alerts": (
        "file_events",
        make_stream_runner(models.model_sql_changes, "report_files"),
    ),
    "sync": (
        "query_revisions",
        make_stream_runner(commits.sync_edits, "query_files", "report_files"),
    ),
    "sessions": ("query_revisions", make_stream_runner(commits.edit_sessions)),
    "validation": ("query_revisions", make_stream_runner(validate_edits)),
    "retarget": (
        "deploy_targets",
        make_stream_runner(operations.retarget_requests, "report_files"),
    ),
    "catalog": ("file_events", update_catalog),
    "history": (
        "query_revisions",
        lambda batch, _, store: history.merge_revision_history(batch, store),
    ),
    "files": (
        "file_events",
        lambda batch, tables, store: ingest.apply_file_events(
            tables("report_files"), batch, store
        ),
    ),
    "requests": ("deploy_targets", validate_targets),
}


@pytest.mark.parametrize("job", JOBS)
def test_single_row_batch_reads_and_shuffles_small_fraction_of_state(
    spark, store, monkeypatch, job
):
    n_reports, (feed_name, run_batch) = 5_000, JOBS[job]
    tables = generate_synthetic_tables(spark, (0, n_reports))
    single_row_df = generate_synthetic_tables(spark, (-7, -6))(feed_name)
    run_batch(tables(feed_name), tables, store)
    initial_snapshot = store.latest()
    path_counts = []
    original_paths = StoredTable.paths

    def spy_paths(*args):
        path_counts.append(len(original_paths(*args)))
        return original_paths(*args)

    # Lower the threshold so that the stored tables are too large to broadcast.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        with shuffled_rows(spark) as shuffle_counts, monkeypatch.context() as patch:
            patch.setattr(StoredTable, "paths", spy_paths)
            run_batch(single_row_df, tables, store)
    assert 0 < sum(shuffle_counts) < n_reports / 20
    # An upload looks up its three ancestor folders in the roots; a sync looks up a name and an alias.
    n_lookup_keys = {"uploads": 3, "sync": 2}.get(job, 1)
    assert 1 <= max(path_counts) <= n_lookup_keys
    for name in initial_snapshot.table_names():
        assert (
            len(set(store.latest().folders(name)) - set(initial_snapshot.folders(name)))
            <= n_lookup_keys
        )


def test_many_requests_for_one_report_avoid_skew_and_duplication(spark):
    n_requests = 200_000
    requests_df = spark.range(n_requests).selectExpr(
        "id AS target_id",
        "'R' AS report",
        "'DEV' AS env",
        "'u' AS url",
        "string(id) AS db_name",
    )
    files_df = create_files_df(
        spark, {"R/M.SemanticModel/definition/expressions.tmdl": PARAMETERS_TEXT}
    )
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), shuffled_rows(spark) as shuffle_counts:
        by_partition = tenants.retarget_parameters(requests_df, files_df).groupBy(
            F.spark_partition_id()
        )
        partition_sizes = [
            size for _, size in by_partition.agg(F.count("new_text")).collect()
        ]
    assert (
        sum(partition_sizes) == max(shuffle_counts) == n_requests
        and max(partition_sizes) < n_requests / 4
    )


@pytest.mark.parametrize(
    ("read", "piece"),
    [
        (formula.calls, f'{formula.CALL_NAME}(s, "a" '),
        (sql_text.canonical, "a {{ b /* "),
        (sql_text.house_style, "a {{ b /* "),
        (sql_text.sources, "a {{ b /* "),
    ],
)
def test_parses_many_unclosed_delimiters_within_time_limit(spark, read, piece):
    start_time = time.monotonic()
    spark.createDataFrame([(piece * 40_000,)], "text string").select(
        F.hash(read("text"))
    ).collect()
    assert time.monotonic() - start_time < 20
