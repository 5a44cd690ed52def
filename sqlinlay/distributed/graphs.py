"""Graph algorithms implemented as iterative joins.

Pointer jumping shortens chains by a constant factor per iteration, so the iteration count is
logarithmic in chain length. Each iteration is materialized to shared scratch storage, and there is
no iteration limit. Most rows may point to a single hub node, so every join is salted. Pointer and
label tables compress so well that Spark would broadcast millions of rows, so they are hinted to
use sort-merge joins.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.skew import (
    salted_lookup_join,
    salted_join,
    with_group_aggregates,
)
from sqlinlay.sources.scratch import materialize, materialize_and_measure

JUMPS_PER_PASS = 3

# A path search caps its open paths at the graph's edge count or this value, whichever is larger.
SPARE_ROUTES = 1_000_000

# Path lengths keep doubling on a cycle, so cap them far above the length of any real path.
_MAX_STEPS = 2**60


def find_chain_roots(pointers: DataFrame) -> DataFrame:
    """Follow ``(node, target)`` pointers, one per node, to the root of each chain.

    Returns ``(node, target, steps)`` with the root as ``target``. Nodes that reach a cycle are omitted.
    """
    chains = materialize(
        pointers.select("node", "target", _cap_steps(1), F.lit(False).alias("ended"))
    )
    prev_n_open = None
    while True:
        next_hops = chains.toDF(
            "target", "next_target", "next_steps", "next_ended"
        ).hint("merge")
        open_chains = chains.filter(~F.col("ended"))
        for _ in range(JUMPS_PER_PASS):
            open_chains = salted_join(
                open_chains, next_hops, ["target"], "left", by="node"
            ).select(
                "node",
                F.coalesce("next_target", "target").alias("target"),
                _cap_steps(F.col("steps") + F.zeroifnull("next_steps")),
                F.coalesce("next_ended", F.lit(True)).alias("ended"),
            )
        chains, metrics = materialize_and_measure(
            open_chains.union(chains.filter("ended")),
            n_open=F.count_if(~F.col("ended")),
        )
        # Each iteration resolves at least one acyclic chain, so no progress means only cycles remain.
        if metrics["n_open"] in (0, prev_n_open):
            return chains.filter("ended").drop("ended")
        prev_n_open = metrics["n_open"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column DataFrame of undirected edges.

    A component is labeled with its smallest node, which is omitted from the result. Each iteration
    links every node to its smallest neighbor and contracts each resulting tree into one node.
    """
    edges = edges.toDF("high", "low")
    merge_history = []
    while True:
        canonical_edges = edges.select(
            F.greatest("high", "low"), F.least("high", "low")
        )
        edges = materialize(
            canonical_edges.toDF("high", "low").filter("high != low").distinct()
        )
        if edges.isEmpty():
            break
        min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("node", "target")
        merges = find_chain_roots(min_neighbors).select(
            "node", F.col("target").alias("component")
        )
        merge_history.append(merges)
        edges = edges.withColumn("edge", F.xxhash64("high", "low"))
        edges = relabel(
            relabel(edges, merges, "low", by="edge"), merges, "high", by="edge"
        )
    if not merge_history:
        return edges.toDF("node", "component")
    return reduce(lambda acc, merges: relabel(acc, merges).union(merges), merge_history)


def relabel(
    df: DataFrame,
    label_mapping: DataFrame,
    name: str = "component",
    *,
    by: str = "node",
) -> DataFrame:
    """Replace the labels in column ``name`` using the ``(old, new)`` rows of ``label_mapping``."""
    joined_df = salted_join(
        df, label_mapping.toDF(name, "_merged").hint("merge"), [name], "left", by=by
    )
    return joined_df.withColumn(name, F.coalesce("_merged", name)).select(df.columns)


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return ``(node, steps)``, the longest path length from each node over ``(node, target)`` edges.

    ``steps`` is null for nodes that can reach a cycle.
    """
    terminals = edges.toDF("node", "target").select("target", F.lit(None))
    # Each iteration resolves at least one node, until only nodes that can reach a cycle remain.
    n_unresolved = F.count_distinct(F.when(~F.col("closed"), F.col("node")))
    paths = _find_best_paths(edges, terminals, F.max, progress=n_unresolved)
    return paths.groupBy("node").agg(
        F.when(F.bool_and("closed"), F.max("steps")).alias("steps")
    )


def shortest_paths(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return ``(node, goal, steps)``, the distance to each goal reachable over ``(node, target)`` edges.

    ``goals`` is ``(node, goal)``: a goal's node and its label, which must have the same type.
    """
    closed_path_stats = F.struct(
        F.count_if("closed"), F.sum(F.when(F.col("closed"), F.col("steps")))
    )
    paths = _find_best_paths(edges, goals, F.min, progress=closed_path_stats)
    return paths.filter("closed").select("node", F.col("target").alias("goal"), "steps")


def _find_best_paths(
    edges: DataFrame,
    terminals: DataFrame,
    agg_func: Callable[[str], Column],
    progress: Column,
) -> DataFrame:
    """Extend ``(node, target, steps, closed)`` paths until the ``progress`` metric converges.

    A closed path has reached one of ``terminals``; an open path continues from its ``target``.
    """
    n_open = F.count_if(~F.col("closed"))
    paths, metrics = materialize_and_measure(
        edges.toDF("node", "target")
        .select("*", _cap_steps(1), F.lit(False).alias("closed"))
        .union(terminals.select("*", _cap_steps(0), F.lit(True)))
        .distinct(),
        n_open=n_open,
        progress=progress,
    )
    max_open_paths = max(metrics["n_open"], SPARE_ROUTES)
    prev_progress = None
    while metrics["n_open"] and metrics["progress"] != prev_progress:
        prev_progress = metrics["progress"]
        extended_paths = _extend_paths(
            paths, agg_func, widest_fork=max_open_paths // metrics["n_open"]
        )
        paths, metrics = materialize_and_measure(
            extended_paths, n_open=n_open, progress=progress
        )
    return paths


def _extend_paths(
    paths: DataFrame, agg_func: Callable[[str], Column], widest_fork: int
) -> DataFrame:
    """Extend each open path with the paths that start at its target.

    If a target's fan-out exceeds ``widest_fork`` open paths, only its closed paths are joined and
    the rest are deferred. This bounds the open paths, which a transitive closure would grow to all
    pairs of nodes.
    """
    closed_paths = paths.filter("closed")
    open_paths = paths.filter(~F.col("closed"))
    is_deferred = F.col("n_open") > widest_fork
    fanout_aggs = {"n_open": F.count("*"), "one": F.min("target")}
    next_hops = (
        with_group_aggregates(open_paths, ["node"], by="target", **fanout_aggs)
        .filter(~is_deferred | (F.col("target") == F.col("one")))
        .select(
            "node",
            F.when(is_deferred, F.col("node")).otherwise(F.col("target")),
            F.when(is_deferred, 0).otherwise(F.col("steps")),
            "closed",
        )
    )
    continuations = closed_paths.union(next_hops).toDF(
        "target", "next_target", "next_steps", "closed"
    )
    extended_paths = salted_lookup_join(
        open_paths.drop("closed"), continuations, ["target"], by="node"
    ).select(
        "node",
        "next_target",
        _cap_steps(F.col("steps") + F.col("next_steps")),
        "closed",
    )
    grouped_paths = closed_paths.union(extended_paths).groupBy(
        "node", "target", "closed"
    )
    return grouped_paths.agg(agg_func("steps").alias("steps")).select(paths.columns)


def _cap_steps(count: Column | int) -> Column:
    return F.least(F.lit(count), F.lit(_MAX_STEPS)).alias("steps")
