"""Detect SQL reuse across reports: shared queries, variants, near-duplicates and repeated lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import repartition_if_small, with_struct_fields
from sqlinlay.distributed.graphs import connected_components
from sqlinlay.distributed.similarity import (
    find_approx_similar_pairs,
    find_similar_groups,
)
from sqlinlay.distributed.skew import with_group_aggregates
from sqlinlay.functions import paths, sql_text
from sqlinlay.functions.text import make_struct, stripped_lines
from sqlinlay.operators.matching import is_direct_child
from sqlinlay.sources.scratch import materialize

MIN_SIMILARITY = 0.8


def find_shared_queries(catalog: DataFrame) -> DataFrame:
    """Return canonical queries used by two or more reports, as candidates for a shared view."""
    return (
        _with_canonical_form(catalog)
        .groupBy("canon_md5")
        .agg(
            F.min("canon_sql").alias("canon_sql"),
            F.count_distinct("report").alias("n_reports"),
            F.count("*").alias("n_queries"),
            F.count_distinct("fingerprint").alias("n_spellings"),
            paths.min_path("path").alias("first_path"),
        )
        .filter(F.col("n_reports") > 1)
    )


def find_query_variants(queries: DataFrame) -> DataFrame:
    """Return query file names with multiple SQL variants, and a path to the most common variant."""
    variants = (
        repartition_if_small(
            queries.filter(is_direct_child() & F.col("sql_text").isNotNull())
        )
        .groupBy("query_file", sql_text.canonical("sql_text").alias("canon_sql"))
        .agg(
            F.count("*").alias("n_files"),
            paths.min_path("query_path").alias("query_path"),
        )
    )
    return (
        variants.groupBy("query_file")
        .agg(
            F.sum("n_files").alias("n_files"),
            F.count("*").alias("n_forms"),
            F.max("n_files").alias("n_standard"),
            F.min_by("query_path", F.struct(-F.col("n_files"), "canon_sql")).alias(
                "standard_path"
            ),
        )
        .filter(F.col("n_forms") > 1)
    )


def cluster_reports(catalog: DataFrame) -> DataFrame:
    """Assign each report a ``family``: its connected component in the graph of shared SQL."""
    report_forms = materialize(
        catalog.select("report", sql_text.canonical_digest("sql_text").alias("form"))
    )
    # Linking each form's reports to a single hub gives the same components as linking every pair.
    star_edges = with_group_aggregates(
        report_forms, ["form"], by="report", hub=F.min("report")
    )
    clusters = _with_component(
        report_forms.select("report").distinct(),
        "report",
        connected_components(star_edges.select("report", "hub")),
    )
    with_sizes = with_group_aggregates(
        clusters, ["component"], by="report", family_size=F.count("*")
    )
    return with_sizes.select(
        "report", F.col("component").alias("family"), "family_size"
    )


def near_duplicate_queries(
    catalog: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Return pairs of canonical forms with similar 3-token shingles; under 1% of pairs are missed."""
    forms = _shingle_canonical_forms(catalog)
    md5_lookup = forms.select("id", "canon_md5")
    return (
        find_approx_similar_pairs(forms, threshold)
        .join(md5_lookup.toDF("id_a", "a"), "id_a")
        .join(md5_lookup.toDF("id_b", "b"), "id_b")
        .select(
            F.least("a", "b").alias("md5_a"),
            F.greatest("a", "b").alias("md5_b"),
            "similarity",
        )
    )


def group_near_duplicates(
    catalog: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Map each canonical form to the most frequent form in its near-duplicate group."""
    forms = _shingle_canonical_forms(catalog)
    groups = with_group_aggregates(
        _with_component(
            forms.drop("tokens"), "id", find_similar_groups(forms, threshold)
        ),
        ["component"],
        by="id",
        standard_md5=F.min_by("canon_md5", F.struct(-F.col("n_queries"), "canon_md5")),
        group_size=F.count("*"),
    )
    return groups.select("canon_md5", "n_queries", "standard_md5", "group_size")


def find_frequent_sql_lines(
    queries: DataFrame, min_support: float = 0.005, min_length: int = 20
) -> DataFrame:
    """Return ``(line, n_files)`` for lowercased lines in at least ``min_support`` of the files."""
    readable = queries.filter(F.col("sql_text").isNotNull())
    lines = F.explode(F.array_distinct(stripped_lines(F.lower("sql_text"))))
    n_readable = readable.select(F.count("*")).scalar()
    return (
        repartition_if_small(readable)
        .select(lines.alias("line"))
        .filter(F.length("line") >= min_length)
        .groupBy("line")
        .agg(F.count("*").alias("n_files"))
        .filter(F.col("n_files") / n_readable >= min_support)
    )


def _with_canonical_form(catalog: DataFrame) -> DataFrame:
    canonical = with_struct_fields(
        catalog, make_struct(canon_sql=sql_text.canonical("sql_text"))
    )
    return canonical.withColumn("canon_md5", F.md5("canon_sql"))


def _shingle_canonical_forms(catalog: DataFrame) -> DataFrame:
    """Build one shingle set per canonical form, so exact duplicates are compared only once.

    The result is materialized to keep the generated IDs stable.
    """
    return materialize(
        _with_canonical_form(catalog)
        .groupBy("canon_md5")
        .agg(F.count("*").alias("n_queries"), F.first("canon_sql").alias("canon_sql"))
        .select(
            F.monotonically_increasing_id().alias("id"),
            "canon_md5",
            "n_queries",
            sql_text.shingles("canon_sql").alias("tokens"),
        )
    )


def _with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF(node_col, "component"), node_col, "left")
    return materialize(
        joined.withColumn("component", F.coalesce("component", node_col))
    )
