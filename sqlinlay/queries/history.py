"""Queries over the history of query files, model files and refresh runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sqlinlay.operators import events, revisions, runs
from sqlinlay.plans import history
from sqlinlay.sources.store import Store
from sqlinlay.sources.tables import Tables

DEFAULT_RESTORE_POINT = datetime(2026, 2, 15)


def query_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each query file's versions with their validity intervals (SCD Type 2)."""
    version = history.merge_revision_history(
        Tables(spark, data_dir).revisions, Store.temporary(spark)
    )
    return version.read("history")


def restore_queries(
    spark: SparkSession,
    data_dir: str,
    at: datetime = DEFAULT_RESTORE_POINT,
    report: str | None = None,
) -> DataFrame:
    """Write and return a point-in-time snapshot of the query files as of ``at``."""
    tables = Tables(spark, data_dir)
    store = Store.temporary(spark)
    version = history.restore_queries(
        tables.queries, tables.revisions, at, store, report
    )
    return version.read("query_files").select("query_path", "sql_text", "revision_id")


def classify_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each revision as a content change, formatting-only change, addition or deletion."""
    tables = Tables(spark, data_dir)
    return revisions.classify_revisions(tables.revisions, tables.queries)


def revision_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each revision back to its originating revision."""
    return revisions.trace_revision_origins(Tables(spark, data_dir).revisions)


def renamed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer model renames from file events, with the query files that must be renamed to match."""
    tables = Tables(spark, data_dir)
    return events.detect_renamed_models(tables.events, tables.files)


def refresh_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each query's retry outcomes to distinguish transient from persistent failures."""
    return runs.summarize_refresh_retries(Tables(spark, data_dir).runs)


def blame_failed_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failed refresh to the revision active at the time, flagging those after an edit."""
    tables = Tables(spark, data_dir)
    return runs.blame_failed_refreshes(tables.runs, tables.revisions)


def refresh_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute query duration quantiles per report and environment."""
    return runs.compute_duration_quantiles(Tables(spark, data_dir).runs)
