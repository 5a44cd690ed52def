"""Streaming queries. Each runs its job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from sqlinlay.sources.store import Store
from sqlinlay.sources.tables import Tables
from sqlinlay.streaming import commits, models, operations


def stream_upload_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog of uploaded reports incrementally as their files arrive."""
    feed = Tables(spark, data_dir).feed("upload_files")
    return (
        models.upload_catalog(feed, Store.temporary(spark)).catch_up().read("catalog")
    )


def stream_call_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls in the model files after applying all save and delete events."""
    feed = Tables(spark, data_dir).feed("file_events")
    return models.call_index(feed, Store.temporary(spark)).catch_up().read("calls")


def stream_model_sql_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each save or delete event that changes a model file's SQL."""
    tables = Tables(spark, data_dir)
    job = models.model_sql_changes(
        tables.feed("file_events"), tables.files, Store.temporary(spark)
    )
    return job.catch_up().read("alerts")


def stream_format_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each saved revision once, using the project's SQL style."""
    feed = Tables(spark, data_dir).feed("query_revisions")
    job = commits.format_edits(feed, Store.temporary(spark))
    return job.catch_up().read("formatted").drop("error")


def stream_sync_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sync outcomes of the query files after applying all revisions."""
    tables = Tables(spark, data_dir)
    store = Store.temporary(spark)
    job = commits.sync_edits(
        tables.feed("query_revisions"), tables.queries, tables.files, store
    )
    outcomes_df = job.catch_up().read("outcomes")
    return outcomes_df.select("query_path", "revision_id", "path", "status", "new_text")


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group commits into editing sessions per author and report."""
    feed = Tables(spark, data_dir).feed("query_revisions")
    return (
        commits.edit_sessions(feed, Store.temporary(spark)).catch_up().read("sessions")
    )


def stream_edit_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which edits were validated by a refresh within a day, and the outcome."""
    feeds = map(Tables(spark, data_dir).feed, ["query_revisions", "refresh_runs"])
    job = commits.edit_validation(*feeds, Store.temporary(spark))
    return job.catch_up().read("verdicts")


def stream_retarget_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's parameter files after applying the latest retarget requests."""
    tables = Tables(spark, data_dir)
    store = Store.temporary(spark)
    job = operations.retarget_requests(
        tables.feed("deploy_targets"), tables.files, store
    )
    retargeted_df = job.catch_up().read("parameter_files")
    return retargeted_df.select(
        "env", "db_name", "path", "target_id", "status", "new_text"
    )


def stream_refresh_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs, failures and late arrivals per environment and hour."""
    feed = Tables(spark, data_dir).feed("refresh_runs")
    return (
        operations.refresh_failures(feed, Store.temporary(spark))
        .catch_up()
        .read("hours")
    )
