"""Queries for analyzing SQL reuse, lineage and dependencies across reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlinlay.operators import columns, dependencies, lineage, reuse, sync, tenants
from sqlinlay.operators.catalog import extract_catalog
from sqlinlay.plans import edits, extract
from sqlinlay.sources.store import Store
from sqlinlay.sources.tables import Tables

DEFAULT_RENAMES = {"core.parcels": "core.packages", "core.calendar": "mart.fiscal_days"}


def shared_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queries that are embedded in multiple reports, ignoring formatting."""
    return reuse.find_shared_queries(_load_catalog(spark, data_dir))


def query_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query names that map to different SQL in different reports."""
    return reuse.find_query_variants(Tables(spark, data_dir).queries)


def report_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports by shared SQL."""
    return reuse.cluster_reports(_load_catalog(spark, data_dir))


def near_duplicate_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate queries."""
    return reuse.near_duplicate_queries(_load_catalog(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate queries and select a representative text for each group."""
    return reuse.group_near_duplicates(_load_catalog(spark, data_dir))


def frequent_sql_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SQL lines that appear in at least 0.5% of query files."""
    lines = reuse.find_frequent_sql_lines(Tables(spark, data_dir).queries)
    return lines.withColumnRenamed("n_files", "approx_files")


def source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the source tables referenced in each catalog query's FROM and JOIN clauses."""
    table_refs = lineage.extract_source_tables(_load_catalog(spark, data_dir))
    return table_refs.select("root", "fingerprint", "source", "n_refs")


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each catalog query's output columns back to their source columns."""
    return columns.column_lineage(_load_catalog(spark, data_dir))


def source_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the queries, reports and deployments affected by a change to each source table."""
    tables = Tables(spark, data_dir)
    requests = tenants.get_active_targets(
        tenants.screen_targets(tables.targets, tables.files)
    )
    return lineage.compute_source_impact(extract_catalog(tables.files), requests)


def approx_source_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store mergeable sketches per source table and use them to estimate its distinct readers."""
    version = extract.update_source_reach(
        _load_catalog(spark, data_dir), "all", Store.temporary(spark)
    )
    return lineage.estimate_reach(version.read("summaries"))


def rename_source_tables(
    spark: SparkSession, data_dir: str, renames: Mapping[str, str] = DEFAULT_RENAMES
) -> DataFrame:
    """Rename source tables in all query files and sync; return each edited file and its outcome."""
    tables = Tables(spark, data_dir)
    version = edits.rename_source_tables(
        tables.queries, tables.files, renames, Store.temporary(spark)
    )
    return version.read("edits").select(
        "query_path",
        "n_replaced",
        "new_sql",
        F.col("status").alias("sync_status"),
        "path",
    )


def refresh_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topological refresh order of each model's tables, flagging dependency cycles."""
    return dependencies.compute_refresh_order(Tables(spark, data_dir).files)


def downstream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downstream tables that need revalidation because a sync changes SQL they depend on."""
    tables = Tables(spark, data_dir)
    changed = sync.updates(sync.sync_queries(tables.queries, tables.files))
    return dependencies.find_downstream_tables(tables.files, changed)


def _load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_catalog(Tables(spark, data_dir).files)
