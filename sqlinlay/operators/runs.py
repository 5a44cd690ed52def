"""Analyze the report refresh log for query failures, edit impact and latency."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.skew import get_last_row_per_key
from sqlinlay.distributed.timeline import as_of_join
from sqlinlay.operators.revisions import REVISION_ORDER

RUN_ORDER = ("started_at", "run_id")
QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
QUANTILE_ACCURACY = 1000
LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)
VALIDATION_WINDOW = timedelta(hours=24)
RETRY_WINDOW = timedelta(minutes=15)


def filter_completed_runs(runs: DataFrame) -> DataFrame:
    """Return the runs whose outcome is ``ok`` or ``failed``."""
    return runs.filter(F.col("outcome").isin("ok", "failed"))


def has_usable_duration() -> Column:
    """Return a predicate for successful runs with a non-negative duration."""
    return (F.col("outcome") == "ok") & (F.col("duration_ms") >= 0)


def find_failing_queries(runs: DataFrame) -> DataFrame:
    """Return ``(report, query_path)`` for queries whose latest completed run failed."""
    outcomes = filter_completed_runs(runs).select(
        "report", "query_path", *RUN_ORDER, "outcome"
    )
    latest_runs = get_last_row_per_key(outcomes, ["report", "query_path"], RUN_ORDER)
    return latest_runs.filter(F.col("outcome") == "failed").select(
        "report", "query_path"
    )


def blame_failed_refreshes(runs: DataFrame, revisions: DataFrame) -> DataFrame:
    """Join each failed run to its active revision and the previous success in its environment.

    The failure is flagged ``suspect`` if that revision was committed after that success started.
    """
    failed = runs.filter(F.col("outcome") == "failed").select(
        "query_path", "env", *RUN_ORDER
    )
    failed = failed.distinct()
    edits = revisions.select("query_path", F.struct(*REVISION_ORDER).alias("edit"))
    successes = runs.filter(F.col("outcome") == "ok").select(
        "query_path", "env", F.struct(*RUN_ORDER).alias("success")
    )
    with_revision = as_of_join(failed, edits, ["query_path"], "started_at")
    with_last_success = as_of_join(
        failed, successes, ["query_path", "env"], "started_at", inclusive=False
    )
    is_suspect = F.coalesce(
        F.col("edit.committed_at") > F.col("success.started_at"), F.lit(False)
    )
    return with_revision.join(
        with_last_success.select("run_id", "success"), "run_id"
    ).select(
        "run_id",
        "query_path",
        "edit.revision_id",
        F.col("success.run_id").alias("last_ok_run_id"),
        is_suspect.alias("suspect"),
    )


def validate_edits(
    revisions: DataFrame, runs: DataFrame, max_delay: timedelta = VALIDATION_WINDOW
) -> DataFrame:
    """Return each revision's ``verdict``: its next completed run's outcome, within ``max_delay``."""
    completed_runs = filter_completed_runs(runs).select(
        "query_path", F.struct(*RUN_ORDER, "outcome").alias("check")
    )
    edits = revisions.select("query_path", *REVISION_ORDER)
    with_next_run = as_of_join(
        edits, completed_runs, ["query_path"], "committed_at", later=True
    )
    is_in_window = F.col("check.started_at") - F.col("committed_at") <= F.lit(max_delay)
    return with_next_run.select(
        "revision_id",
        "query_path",
        F.when(is_in_window, F.col("check.run_id")).alias("run_id"),
        F.when(is_in_window, F.col("check.outcome"))
        .otherwise("unchecked")
        .alias("verdict"),
    )


def summarize_refresh_retries(runs: DataFrame) -> DataFrame:
    """Count failures and retry outcomes per query and environment.

    A retry is the next completed run against the same database, if it starts within
    ``RETRY_WINDOW``. A query whose retries succeed is flaky; one whose retries also fail is broken.
    """
    keys = ["query_path", "env", "db_name"]
    attempts = filter_completed_runs(runs).select(*keys, *RUN_ORDER, "outcome")
    failures = attempts.filter(F.col("outcome") == "failed").distinct()
    retries = attempts.select(*keys, F.struct(*RUN_ORDER, "outcome").alias("retry"))
    is_in_window = F.col("retry.started_at") - F.col("started_at") <= F.lit(
        RETRY_WINDOW
    )
    return (
        as_of_join(failures, retries, keys, "started_at", later=True, inclusive=False)
        .groupBy("query_path", "env")
        .agg(
            F.count("*").alias("n_failed"),
            F.count_if(is_in_window & (F.col("retry.outcome") == "ok")).alias(
                "n_recovered"
            ),
            F.count_if(is_in_window & (F.col("retry.outcome") == "failed")).alias(
                "n_failed_again"
            ),
        )
    )


def count_hourly_failures(runs: DataFrame) -> DataFrame:
    """Count runs, failures and late arrivals per environment and hour, in batch or streaming."""
    is_late = F.col("received_at") - F.col("started_at") > F.lit(LATE_ARRIVAL_THRESHOLD)
    return (
        runs.dropDuplicates(["run_id"])
        .withColumn("hour", F.window("started_at", "1 hour"))
        .groupBy("env", F.col("hour.start").alias("hour_start"))
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(F.col("outcome") == "failed").alias("n_failed"),
            F.count_if(is_late).alias("n_late"),
            F.max(F.when(has_usable_duration(), F.col("duration_ms"))).alias(
                "max_ok_ms"
            ),
        )
    )


def compute_duration_quantiles(runs: DataFrame) -> DataFrame:
    """Compute approximate duration percentiles of successful runs, with at most 0.1% rank error."""
    durations = runs.filter(has_usable_duration()).select(
        "run_id", "report", "env", "duration_ms"
    )
    percentiles = F.percentile_approx(
        "duration_ms", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        durations.distinct()
        .groupBy("report", "env")
        .agg(
            F.count("*").alias("n_runs"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
