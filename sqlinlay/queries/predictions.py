"""Machine learning queries. Each trains, saves and applies a model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sqlinlay.learning import links, refreshes, subjects
from sqlinlay.sources.store import Store
from sqlinlay.sources.tables import Tables

# Rows before this timestamp are used for training; rows at or after it are scored.
CUTOFF = datetime(2026, 3, 1)


def predict_query_links(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the acceptance probability of each candidate (query file, model file) pair."""
    tables = Tables(spark, data_dir)
    store = Store.temporary(spark)
    result = links.predict_query_links(
        tables.reviews, tables.queries, tables.files, cutoff, store
    )
    return result.read("scores").select("review_id", "query_path", "path", "score")


def predict_refresh_failure(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the failure probability of each refresh run."""
    tables = Tables(spark, data_dir)
    store = Store.temporary(spark)
    result = refreshes.predict_refresh_failure(
        tables.runs, tables.queries, cutoff, store
    )
    return result.read("predictions").select("run_id", "query_path", "risk")


def predict_refresh_duration(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the duration of each refresh run in milliseconds."""
    tables = Tables(spark, data_dir)
    store = Store.temporary(spark)
    result = refreshes.predict_refresh_duration(
        tables.runs, tables.queries, cutoff, store
    )
    return result.read("predictions").select("run_id", "query_path", "predicted_ms")


def cluster_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the query files into eight subject areas."""
    result = subjects.cluster_queries(
        Tables(spark, data_dir).queries, Store.temporary(spark)
    )
    return result.read("assignments").select("query_path", "cluster")
