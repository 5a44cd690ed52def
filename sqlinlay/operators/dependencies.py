"""Dependencies between the tables of one model, referenced as ``#"Name"`` in model text.

A reference resolves to every file with that stem under the same root. Graph traversals therefore
use stems as nodes, which avoids expanding a widely shared and referenced stem into file pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.graphs import longest_paths, shortest_paths
from sqlinlay.distributed.skew import salted_join, with_group_aggregates
from sqlinlay.functions import paths
from sqlinlay.functions.text import find_all
from sqlinlay.operators import layout
from sqlinlay.sources.scratch import materialize, materialize_and_measure


def compute_refresh_order(files: DataFrame) -> DataFrame:
    """Return the dependency count and refresh ``level`` of each model file that has a root.

    A file is refreshed after all lower levels. ``level`` is null in or downstream of a cycle.
    """
    tables = _tables(files)
    edges = materialize(_build_dependency_edges(tables))
    depths = longest_paths(edges.select("node", "needed")).toDF("needed", "steps")
    level = F.when(F.bool_and(F.col("steps").isNotNull()), F.max("steps") + 1)
    file_levels = (
        edges.join(materialize(depths), "needed")
        .groupBy("path")
        .agg(F.sum("n_files").alias("n_dependencies"), level.alias("level"))
    )
    return tables.join(file_levels, "path", "left").select(
        "path",
        "root",
        F.zeroifnull("n_dependencies").alias("n_dependencies"),
        F.nvl2("n_dependencies", "level", F.lit(0)).cast("int").alias("level"),
    )


def find_downstream_tables(files: DataFrame, changed: DataFrame) -> DataFrame:
    """Return ``(changed_path, path, hops)`` for each file downstream of a ``changed.path``."""
    tables = _tables(files)
    edges = tables.withColumn("mention", F.explode("mentions")).select(
        "path", _node_id("stem").alias("dependant"), _node_id("mention").alias("node")
    )
    targets = tables.join(changed.select("path"), "path").select(
        _node_id("stem"), "path"
    )
    distances = shortest_paths(edges.select("dependant", "node"), targets)
    return (
        edges.join(distances, "node")
        .filter(F.col("path") != F.col("goal"))
        .groupBy(F.col("goal").alias("changed_path"), "path")
        .agg((F.min("steps") + 1).cast("int").alias("hops"))
    )


def _tables(files: DataFrame) -> DataFrame:
    """Return ``(path, root, stem, mentions)`` for each model file that has a root."""
    references = F.array_distinct(find_all("text", '#(?="([^"]*+)")', 1))
    model_files = layout.model_files(files).withColumns(
        {"stem": paths.stem("path"), "mentions": F.coalesce(references, F.array())}
    )
    rooted_files = layout.with_root(model_files, layout.find_all_roots(files)).dropna(
        subset="root"
    )
    tables, metrics = materialize_and_measure(
        rooted_files.select("path", "root", "stem", "mentions"),
        has_quotes=F.bool_or(F.col("stem").contains('"')),
    )
    return (
        materialize(_with_quoted_stems(tables, files))
        if metrics["has_quotes"]
        else tables
    )


def _with_quoted_stems(tables: DataFrame, files: DataFrame) -> DataFrame:
    """Add references to stems that contain a quote, which the initial scan truncates at the quote.

    Only files under the same root that reference the truncated prefix are rescanned.
    """
    quoted_stems = (
        tables.filter(F.col("stem").contains('"')).select("root", "stem").distinct()
    )
    quoted_stems = quoted_stems.withColumn(
        "beginning", F.substring_index("stem", '"', 1)
    )
    references = tables.select("path", "root", F.explode("mentions").alias("beginning"))
    candidates = materialize(
        salted_join(references, quoted_stems, ["root", "beginning"], by="path")
    )
    confirmed = (
        files.join(candidates, "path")
        .filter(F.contains("text", F.concat(F.lit('#"'), "stem", F.lit('"'))))
        .groupBy("path")
        .agg(F.collect_list("stem").alias("more"))
    )
    all_references = F.concat("mentions", F.coalesce("more", F.array()))
    return (
        tables.join(confirmed, "path", "left")
        .withColumn("mentions", all_references)
        .drop("more")
    )


def _build_dependency_edges(tables: DataFrame) -> DataFrame:
    """Return ``(path, node, needed, n_files)`` for each reference that resolves to another file.

    Files that reference their own stem depend on the other files with that stem, so they form a
    second node for it, flagged ``upper``. Several such files depend on each other, which gives that
    node a self-loop.
    """
    is_own_stem = F.col("name") == F.col("stem")
    has_self_reference = F.array_contains("mentions", F.col("stem"))
    names = F.array_union(F.array("stem"), "mentions")
    name_counts = with_group_aggregates(
        tables.select(
            "path",
            "root",
            "stem",
            has_self_reference.alias("upper"),
            F.explode(names).alias("name"),
        ),
        ["root", "name"],
        by="path",
        n_named=F.count_if(is_own_stem),
        n_upper=F.count_if(is_own_stem & F.col("upper")),
    )
    self_count = is_own_stem.cast("int")
    n_files = F.col("n_named") - self_count
    return name_counts.filter((~is_own_stem | F.col("upper")) & (n_files > 0)).select(
        "path",
        _node_id("stem", F.col("upper")).alias("node"),
        _node_id("name", F.col("n_upper") - self_count > 0).alias("needed"),
        n_files.alias("n_files"),
    )


def _node_id(stem_col: str, has_self_reference: Column | bool = False) -> Column:
    return F.concat_ws("/", "root", stem_col, F.when(F.lit(has_self_reference), ""))
