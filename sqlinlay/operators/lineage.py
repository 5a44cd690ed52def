"""Table-level lineage: source table extraction, impact analysis and table renames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import repartition_if_small, with_struct_fields
from sqlinlay.distributed.skew import skewed_block_join
from sqlinlay.functions import sql_text
from sqlinlay.functions.text import value_counts
from sqlinlay.sources.scratch import materialize

# 2^14 registers: at most 8 KiB per sketch, with a standard error below 1%.
SKETCH_PRECISION = 14


def extract_source_tables(catalog: DataFrame) -> DataFrame:
    """Explode each catalog row into one row per referenced table, adding ``source`` and ``n_refs``."""
    source_counts = F.inline(value_counts(sql_text.sources("sql_text")))
    return catalog.select("*", source_counts.alias("source", "n_refs"))


def compute_source_impact(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute exact counts of queries, reports, active requests and tenant databases per source.

    Queries are pre-aggregated by report and requests by database before the join.
    """
    query_counts = (
        extract_source_tables(catalog)
        .groupBy("source", "report")
        .agg(F.count("*").alias("n_queries"))
    )
    request_counts = requests.groupBy("report", "db_name").agg(
        F.count("*").alias("n_targets")
    )
    query_counts = materialize(query_counts)
    request_counts = materialize(request_counts)
    joined = skewed_block_join(
        query_counts.drop("n_queries"),
        request_counts,
        "report",
        by=("source", "db_name"),
    )
    return (
        query_counts.unionByName(joined, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("n_queries").alias("n_queries"),
            F.count("n_queries").alias("n_reports"),
            F.zeroifnull(F.sum("n_targets")).alias("n_targets"),
            F.count_distinct("db_name").alias("n_databases"),
        )
    )


def build_reach_summaries(catalog: DataFrame) -> DataFrame:
    """Build each source's query count and HyperLogLog sketches of its SQL digests and reports."""
    with_digests = catalog.withColumn("form", sql_text.canonical_digest("sql_text"))
    return (
        extract_source_tables(with_digests)
        .groupBy("source")
        .agg(
            F.count("*").alias("n_queries"),
            F.hll_sketch_agg("form", SKETCH_PRECISION).alias("forms"),
            F.hll_sketch_agg("report", SKETCH_PRECISION).alias("reports"),
        )
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge :func:`build_reach_summaries` output for disjoint catalog subsets into one row per source."""
    return summaries.groupBy("source").agg(
        F.sum("n_queries").alias("n_queries"),
        F.hll_union_agg("forms").alias("forms"),
        F.hll_union_agg("reports").alias("reports"),
    )


def estimate_reach(summaries: DataFrame) -> DataFrame:
    """Estimate the number of distinct canonical queries and reports that read each source."""
    return summaries.select(
        "source",
        "n_queries",
        F.least(F.hll_sketch_estimate("forms"), "n_queries").alias("approx_forms"),
        F.least(F.hll_sketch_estimate("reports"), "n_queries").alias("approx_reports"),
    )


def rename_sources(queries: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Return ``(query_path, n_replaced, new_sql)`` for each query file that reads a renamed table."""
    rewritten = with_struct_fields(
        repartition_if_small(queries), sql_text.rename_sources("sql_text", renames)
    )
    return rewritten.filter(F.col("n_replaced") > 0).select(
        "query_path", "n_replaced", "new_sql"
    )
