"""Near-duplicate detection using an LSH forest of MinHash signatures.

1. Texts with the same shingle set collapse into one node, so exact duplicates add no further work.
2. Each tree orders the nodes by a path of MinHash values. A region is the set of nodes that share a
   prefix. Regions too large for one task are split by a longer prefix, so depth adapts to the data.
3. A region's shingle sets are compared in a cell. Candidate pairs are neighbours by longest common
   prefix, and every link is verified on the full sets. Regions with the same leader (lowest node)
   share a cell, so each set is shuffled a few times rather than once per tree.
4. Splitting a dense group of near duplicates can separate two linked nodes. Outliers (nodes still
   outside the group's main component) are therefore compared with the whole group, block by block.
5. Pages generated from one template may all be outliers. When there are many, an exact filter on
   their rarest shingles finds the links among them, and only unresolved nodes are compared in
   blocks.

Only links that merge components are emitted, never all pairs in a group.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.graphs import connected_components, relabel
from sqlinlay.distributed.similarity import find_sparse_pairs
from sqlinlay.distributed.skew import (
    SALT_MASK_COLUMN,
    join_salted_groups,
    aggregate_with_salts,
    with_group_aggregates,
)
from sqlinlay.llm import batches, minhash
from sqlinlay.llm.corpus import (
    broadcast_if_small,
    doc_key,
    join_by_document,
    exclude_documents,
)
from sqlinlay.llm.minhash import SimilarityConfig
from sqlinlay.sources.scratch import materialize

# Fixed overhead added to a node's shingle count, so tiny sets also count towards the region limit.
NODE_WEIGHT = 256
MAX_REGION_WEIGHT = 1 << 18

# A node belongs to a dense group if at least this many of its regions were split. With fewer, it
# only shares a passage with many other nodes, and the remaining trees find its links.
DENSE_REGION_TREES = 3


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    region_weight: int = MAX_REGION_WEIGHT,
    link_outliers: bool = True,
) -> DataFrame:
    """Return ``(doc_id, doc_key, n_shingles, component_id, kept)`` per ``(doc_id, text)`` row.

    Words are split on ASCII whitespace, A-Z is lowercased, and shingles are compared as 64-bit
    hashes. A text shorter than one shingle forms a single shingle. ``component_id`` is the lowest
    id in the connected component, and ``kept`` marks that document.

    Step 4 costs a dense group's outliers times its main component plus unresolved outliers. With
    ``link_outliers=False`` all work is linear, but an outlier whose only links are in other blocks
    remains a singleton group. A very long text needs about twelve times its size in task memory.

    Null and wordless texts have no shingles and no links. Null ids sort last. Each row is evaluated
    on its own text, and rows with the same id and text get the same result. Other columns are
    ignored, and empty input produces empty output.
    """
    sketches = materialize(
        _with_sketches(docs, similarity, "doc_id", doc_key().alias("doc_key")).drop(
            "shingles"
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("is_late"), "doc_id", "doc_key")
    nodes = aggregate_with_salts(
        sketches.filter("n_shingles > 0"),
        ["digest"],
        by="doc_key",
        first=F.min(sort_key),
        weight=F.first("n_shingles") + NODE_WEIGHT,
        signature=F.first("signature"),
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    levels = _build_lsh_forest(nodes, similarity, region_weight)
    sets = _compute_shingle_sets(
        docs, nodes.join(levels[0].select("node").distinct(), "node"), similarity
    )
    cells = _assign_region_cells(levels, region_weight).withColumn(
        "component", F.col("node")
    )
    components = materialize(connected_components(_links(cells, sets, similarity)))
    labelled = _with_components(nodes, components)
    oversized_regions = levels[0].filter("is_crowded")
    if link_outliers and not oversized_regions.isEmpty():
        members = _find_dense_group_members(oversized_regions, components)
        links = _find_outlier_links(members, sets, similarity, region_weight)
        labelled = relabel(labelled, connected_components(links))

    labelled = materialize(
        labelled.select(
            "node",
            "component",
            "first",
            "digest",
            F.col(SALT_MASK_COLUMN).alias("salts"),
        )
    )
    representatives = with_group_aggregates(
        labelled, ["component"], by="node", keeper=F.min("first")
    )
    representatives = representatives.select(
        "digest", "keeper", F.col("salts").alias(SALT_MASK_COLUMN)
    )
    representative = F.coalesce("keeper", sort_key)
    return join_salted_groups(
        sketches, representatives, ["digest"], by="doc_key"
    ).select(
        "doc_id",
        "doc_key",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative == sort_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    Repeated rows are deduplicated too. Rows without words belong to no group and are all kept.
    """
    groups = find_near_duplicate_groups(docs, similarity).filter("n_shingles > 0")
    row_counts = groups.groupBy("doc_id", "doc_key", "kept").agg(
        F.count("*").alias("n_rows")
    )
    duplicates = materialize(row_counts.filter("not kept or n_rows > 1"))
    repeated_keys = broadcast_if_small(
        duplicates.filter("kept").select("doc_id", "doc_key")
    )
    deduplicated = join_by_document(docs, repeated_keys, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return exclude_documents(docs, duplicates).union(deduplicated)


def _with_sketches(
    docs: DataFrame,
    similarity: SimilarityConfig,
    *kept: Column | str,
    with_shingles: bool = False,
) -> DataFrame:
    sketch = batches.map_texts(
        lambda texts: minhash.compute_sketches(
            texts, similarity, with_shingles=with_shingles
        ),
        minhash.SKETCH_TYPE,
    )
    return (
        docs.select(*kept, sketch.alias("sketch"))
        .select("*", "sketch.*")
        .drop("sketch")
    )


def _build_lsh_forest(
    nodes: DataFrame, similarity: SimilarityConfig, region_weight: int
) -> list[DataFrame]:
    """Return one DataFrame per depth, with a row per node and region it shares with other nodes.

    Only oversized regions are split at the next depth.
    """
    path_length = similarity.depths[-1]
    tree_ids = F.explode(F.sequence(F.lit(0), F.lit(similarity.n_trees - 1)))
    rows = nodes.select("*", tree_ids.alias("region")).select(
        "node",
        "weight",
        "region",
        F.substring("signature", F.col("region") * path_length + 1, path_length).alias(
            "path"
        ),
    )
    levels = []
    for prev_depth, depth in zip((0, *similarity.depths), similarity.depths):
        step = depth - prev_depth
        rows = rows.select(
            "node",
            "weight",
            F.xxhash64("region", F.substring("path", 1, step)).alias("region"),
            F.substring("path", step + 1, path_length).alias("path"),
        )
        aggregates = {
            "n": F.count("*"),
            "leader": F.min("node"),
            "load": F.sum("weight"),
        }
        regions = aggregate_with_salts(
            rows, ["region"], by="node", **aggregates
        ).filter("n > 1")
        shared = join_salted_groups(rows, regions, ["region"], by="node").filter(
            "n > 1"
        )
        levels.append(
            materialize(shared.withColumn("is_crowded", F.col("load") > region_weight))
        )
        rows = levels[-1].filter("is_crowded")
        if rows.isEmpty():
            break
    return levels


def _assign_region_cells(levels: list[DataFrame], region_weight: int) -> DataFrame:
    """Return ``(cell, node)`` assignments.

    A region that is still oversized is split into blocks, each including the region's leader.
    """
    leaves = reduce(
        DataFrame.union,
        (level.filter("not is_crowded") for level in levels[:-1]),
        levels[-1],
    )
    # Round up to a power of two so that a dense group's blocks line up across trees.
    n_blocks = F.pow(2, F.ceil(F.log2(F.ceil(F.col("load") / region_weight)))).cast(
        "long"
    )
    cell = F.xxhash64("leader", n_blocks, _node_block_id(n_blocks))
    member = F.explode(F.array("node", "leader"))
    return leaves.select(cell.alias("cell"), member.alias("node")).distinct()


def _find_dense_group_members(
    oversized_regions: DataFrame, components: DataFrame
) -> DataFrame:
    """Return one row per node and dense group.

    The group id (``crowd``) is the largest component of an oversized region. ``is_stray`` marks
    outliers. A singleton never counts as the main component, so its node is an outlier too.
    """
    members = oversized_regions.groupBy("node", "weight").agg(
        F.collect_list("region").alias("regions")
    )
    members = members.filter(F.size("regions") >= DENSE_REGION_TREES)
    members = _with_components(members, components)
    members = materialize(
        members.select("*", F.explode("regions").alias("region")).drop("regions")
    )
    component_sizes = aggregate_with_salts(
        members, ["region", "component"], by="node", n=F.count("*")
    )
    largest = F.max(F.struct("n", "component"))
    main_components = component_sizes.groupBy("region").agg(
        F.bit_or(SALT_MASK_COLUMN).alias(SALT_MASK_COLUMN),
        largest["component"].alias("crowd"),
        largest["n"].alias("n"),
    )
    is_outlier = F.bool_and((F.col("component") != F.col("crowd")) | (F.col("n") == 1))
    members = materialize(
        join_salted_groups(members, main_components, ["region"], by="node")
        .groupBy("crowd", "node", "weight", "component")
        .agg(is_outlier.alias("is_stray"))
    )
    weight_sums = {
        "load": F.sum("weight"),
        "stray_load": F.expr("sum(weight) FILTER (WHERE is_stray)"),
    }
    return with_group_aggregates(members, ["crowd"], by="node", **weight_sums).dropna()


def _find_outlier_links(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    region_weight: int,
) -> DataFrame:
    """Find links between outliers and the other members of their dense group.

    Outliers that exceed one block go through the exact filter first. If they make up at least half
    of the group's weight, the main component is filtered with them.
    """
    is_outlier = F.col("is_stray")
    outlier_weight = F.col("stray_load")
    has_many_outliers = outlier_weight > region_weight
    is_group_filtered = has_many_outliers & (2 * outlier_weight >= F.col("load"))
    filter_input = members.filter(is_group_filtered | (has_many_outliers & is_outlier))
    if filter_input.isEmpty():
        return _links(
            _assign_dense_group_cells(members, F.lit(True), region_weight),
            sets,
            similarity,
        )

    tokens = F.arrow_udf(minhash.as_lists, "array<long>")("shingles")
    token_lists = (
        sets.join(filter_input, "node", "semi")
        .select("node", tokens)
        .toDF("id", "tokens")
    )
    pairs, unresolved = find_sparse_pairs(
        materialize(token_lists), similarity.percent / 100
    )
    members = materialize(
        members.join(unresolved.toDF("node", "is_dense"), "node", "left")
    )
    is_unresolved = ~is_group_filtered | F.col("is_dense").isNotNull()
    is_target = (
        ~has_many_outliers
        | F.col("is_dense").eqNullSafe(True)
        | (is_unresolved & ~is_outlier)
    )
    cells = _assign_dense_group_cells(
        members.filter(is_unresolved), is_target, region_weight
    )
    return _links(cells, sets, similarity).union(pairs.drop("similarity"))


def _assign_dense_group_cells(
    members: DataFrame, is_target: Column, region_weight: int
) -> DataFrame:
    """Return ``(cell, node, component)``, pairing each outlier block with each target block."""

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("weight"))) / region_weight)

    def cell_id(outlier_block: Column, target_block: Column) -> Column:
        return F.xxhash64("crowd", outlier_block, target_block)

    is_outlier = F.col("is_stray")
    block_counts = {
        "n_blocks": count_blocks(is_target),
        "n_stray_blocks": count_blocks(is_outlier),
    }
    members = with_group_aggregates(
        members, ["crowd"], by="node", **block_counts
    ).dropna(subset=[*block_counts])
    n_blocks, n_outlier_blocks = map(F.col, block_counts)
    target_cells = F.transform(
        _all_block_ids(n_outlier_blocks), lambda n: cell_id(n, _node_block_id(n_blocks))
    )
    outlier_cells = F.transform(
        _all_block_ids(n_blocks), lambda n: cell_id(_node_block_id(n_outlier_blocks), n)
    )
    combined_cells = F.array_union(target_cells, outlier_cells)
    cells = (
        F.when(~is_outlier, target_cells)
        .when(~is_target, outlier_cells)
        .otherwise(combined_cells)
    )
    return members.select(F.explode(cells).alias("cell"), "node", "component")


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute the shingle sets of ``nodes``, which is cheaper than storing every node's set."""
    node_keys = broadcast_if_small(
        materialize(nodes.select("node", "first.doc_id", "first.doc_key"))
    )
    texts = join_by_document(docs.select("doc_id", "text"), node_keys, "inner")
    sets = _with_sketches(texts, similarity, "node", with_shingles=True)
    return materialize(
        sets.select("node", "signature", "shingles").dropDuplicates(["node"])
    )


def _links(
    cells: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    return (
        cells.join(sets, "node")
        .groupBy("cell")
        .applyInArrow(
            lambda cell: minhash.find_links_in_cell(cell, similarity),
            "node long, other long",
        )
    )


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _node_block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _all_block_ids(n_blocks: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), n_blocks - 1)
