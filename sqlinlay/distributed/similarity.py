"""Jaccard similarity joins over sets of 64-bit tokens.

Sets are ``(id, tokens)``. With tokens sorted by ascending frequency, two similar sets must share a
token in their prefixes, so only the prefixes are indexed (prefix and positional filters: Xiao
et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). A small bitmap per set
bounds the difference of a pair and prunes most remaining candidates inside the join (Sandes et al.,
"Bitmap Filter", 2020). The filters produce no false negatives under any token order, provided all
sets use the same order.

When approximate recall is acceptable, MinHash LSH generates the candidates instead. Its candidate
count scales with the number of similar pairs, while prefix filter candidates grow superlinearly
with the data.
"""

import math
from fractions import Fraction
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import estimate_task_count, with_struct_fields
from sqlinlay.distributed.graphs import connected_components
from sqlinlay.distributed.skew import (
    BROADCAST_KEYS,
    skewed_block_join,
    salted_join,
    with_group_aggregates,
)
from sqlinlay.functions.text import make_struct
from sqlinlay.sources.scratch import materialize, materialize_and_measure

BITMAP_WORDS = 4

# Number of hash buckets for token frequencies. The counts are broadcast to sort each set's tokens.
COUNTERS = 1 << 20

# A token with more than one task's share of the work gets an extra block per this many entries.
BLOCK_SIZE = 1000

# Tokens with up to this many index entries are compared pairwise; above it, a token is hot.
CROWD_SIZE = 32

# Verifying a candidate shuffles both of its sets, which is cheap up to this many candidates per set.
MAX_SPARSE_CANDIDATES = 4

# LSH bands are sized so that a pair at the threshold collides in a band with about this probability.
BAND_COLLISION_PROBABILITY = 0.2


def find_similar_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``(id_a, id_b, similarity)``, with ``id_a < id_b``, for pairs at or above the threshold."""
    min_similarity = _to_fraction(threshold)
    postings = _assign_single_block(
        _build_postings(_build_prefixes(sets, min_similarity), min_similarity)
    )
    return _verified(
        _find_candidate_pairs(_assign_token_blocks(postings), min_similarity),
        sets,
        min_similarity,
    )


def find_approx_similar_pairs(
    sets: DataFrame, threshold: float, miss_rate: float = 0.005
) -> DataFrame:
    """Approximate :func:`find_similar_pairs` using MinHash LSH.

    ``miss_rate`` is the false negative rate for pairs exactly at the threshold; more similar pairs
    are missed far less often. Every pair is verified, so there are no false positives.
    """
    min_similarity = _to_fraction(threshold)
    match_probability = min(threshold, 0.9)
    band_size = max(
        1, int(math.log(BAND_COLLISION_PROBABILITY) / math.log(match_probability))
    )
    n_bands = math.ceil(
        math.log(miss_rate) / math.log(1 - match_probability**band_size)
    )
    minhashes = [f"min(xxhash64({seed}, token))" for seed in range(n_bands * band_size)]
    bands = (
        F.expr(f"xxhash64({i}, {', '.join(minhashes[i::n_bands])})")
        for i in range(n_bands)
    )
    signatures = sets.select("id", F.explode("tokens").alias("token")).groupBy("id")
    size = F.count("*").alias("size")
    signatures = materialize(
        signatures.agg(size, *_bitmap_aggregates(), F.array(*bands).alias("bands"))
    )
    band_entries = signatures.select(
        F.explode("bands"), "id", F.struct(*signatures.columns[:-1])
    )
    join_sides = band_entries.toDF("band", "a", "small"), band_entries.toDF(
        "band", "b", "large"
    )
    pairs = skewed_block_join(*join_sides, "band", by=("a", "b")).filter("a < b")
    candidates = pairs.filter(
        _passes_overlap_filter(min_similarity, "small.size", "large.size")
    )
    return _verified(candidates.select("a", "b"), sets, min_similarity)


def find_similar_groups(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the :func:`connected_components` of the similar pairs without enumerating every pair.

    Each posting of a hot token is first compared with a single pivot set. This connects a large
    cluster of near-duplicates in linear time, and comparisons within the cluster are then skipped.
    """
    min_similarity = _to_fraction(threshold)
    prefixes = _build_prefixes(sets, min_similarity)
    postings = _build_postings(prefixes, min_similarity)

    def build_edges(candidates: DataFrame) -> DataFrame:
        return _verified(candidates, sets, min_similarity).drop("similarity")

    pivot_id = F.min_by("id", F.xxhash64("token", "id"))
    hot_token_pivot = F.when(F.count_if("indexed") > CROWD_SIZE, pivot_id).alias("id")
    pivots = materialize(postings.groupBy("token").agg(hot_token_pivot).dropna())
    if pivots.isEmpty():
        return connected_components(
            build_edges(
                _find_candidate_pairs(_assign_single_block(postings), min_similarity)
            )
        )
    set_summary = F.struct(*prefixes.drop("prefix").columns)
    pivots = materialize(
        pivots.join(prefixes, "id").select("token", set_summary.alias("small"))
    )
    with_pivots = _with_token_values(
        postings.select("token", "id", set_summary.alias("large")), pivots
    )
    pivot_pairs = with_pivots.filter(
        F.isnotnull("small")
        & _passes_overlap_filter(min_similarity, "small.size", "large.size")
    )
    groups = materialize(
        connected_components(build_edges(pivot_pairs.select("id", "small.id")))
    )
    members = groups.union(groups.select("component", "component").distinct()).toDF(
        "id", "group"
    )
    grouped_prefixes = materialize(prefixes.join(members.hint("merge"), "id", "left"))
    remaining_edges = build_edges(
        _find_candidate_pairs(
            _assign_token_blocks(_build_postings(grouped_prefixes, min_similarity)),
            min_similarity,
        )
    )
    return connected_components(groups.union(remaining_edges))


def find_sparse_pairs(sets: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs found in linear time, and ``(id, is_dense)`` for unresolved sets.

    A set is dense if even its rarest tokens are hot or produce many candidates. Any pair from
    :func:`find_similar_pairs` that is omitted here has two unresolved sets, at least one of them dense.
    """
    min_similarity = _to_fraction(threshold)
    postings = _build_postings_with_counts(sets, min_similarity)
    is_hot_token = F.col("n_indexed") > CROWD_SIZE
    pairs = _find_candidate_pairs(
        _assign_single_block(postings.filter(~is_hot_token)), min_similarity
    )
    pairs = materialize(pairs.toDF("id", "other").distinct())
    high_degree_ids = (
        pairs.groupBy("id")
        .count()
        .filter(F.col("count") > MAX_SPARSE_CANDIDATES)
        .select("id")
    )
    dense_ids = (
        postings.filter(is_hot_token & F.col("indexed"))
        .select("id")
        .union(high_degree_ids)
        .distinct()
    )
    dense_ids = materialize(dense_ids)
    dense_neighbor_ids = pairs.join(dense_ids, "id", "left_semi").select("other")
    affected_ids = postings.filter(is_hot_token).select("id").union(dense_neighbor_ids)
    flagged_ids = dense_ids.withColumn("is_dense", F.lit(True)).union(
        affected_ids.select("id", F.lit(False))
    )
    unresolved_sets = flagged_ids.groupBy("id").agg(
        F.bool_or("is_dense").alias("is_dense")
    )
    return (
        _verified(pairs.join(dense_ids, "id", "left_anti"), sets, min_similarity),
        unresolved_sets,
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _meets_ratio(part: Column, min_ratio: Fraction, whole: Column) -> Column:
    return (
        part.cast("long") * min_ratio.denominator
        >= whole.cast("long") * min_ratio.numerator
    )


def _build_prefixes(sets: DataFrame, least: Fraction) -> DataFrame:
    """Compute each set's ``size``, bitmap and token ``prefix`` without shuffling the sets."""
    max_distance = 1 - least
    prefix_length = F.expr(
        f"int(size(tokens) * {max_distance.numerator}L DIV {max_distance.denominator}) + 1"
    )
    bitmaps = (
        F.expr(
            f"aggregate(tokens, 0L, (bits, token) -> bits ^ {_token_bit_sql(word)}) AS bits{word}"
        )
        for word in range(BITMAP_WORDS)
    )
    size = F.size("tokens")
    prefix = F.slice(_sort_tokens_by_frequency(sets), 1, prefix_length).alias("prefix")
    return materialize(
        sets.filter(size > 0).select("id", size.alias("size"), *bitmaps, prefix)
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> Column:
    """Sort ``tokens`` by approximate frequency. Hash collisions can only overestimate a frequency."""
    token_buckets = sets.select(F.explode("tokens").alias("token")).groupBy(
        F.pmod("token", COUNTERS)
    )
    bucket_ids, counts = (
        column.to_numpy() for column in token_buckets.count().toArrow().columns
    )
    frequencies = np.zeros(COUNTERS, np.float32)
    frequencies[bucket_ids] = counts
    frequencies_bc = sets.sparkSession.sparkContext.broadcast(frequencies)

    @F.arrow_udf("array<long>")
    def sort_tokens(token_lists: pa.Array) -> pa.Array:
        tokens = token_lists.flatten().to_numpy()
        sizes = token_lists.value_lengths().to_numpy()
        row_indices = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort(
            (
                tokens,
                frequencies_bc.value[tokens % len(frequencies_bc.value)],
                row_indices,
            )
        )
        return pa.ListArray.from_arrays(np.append(0, sizes.cumsum()), tokens[order])

    return sort_tokens("tokens")


def _build_postings(prefixes: DataFrame, least: Fraction) -> DataFrame:
    """Explode the prefixes into one posting per set and prefix token.

    ``remaining`` counts a set's tokens from this position onward. All postings probe the index, but
    only the ``indexed`` ones are stored in it: a shorter prefix suffices for a pair's smaller set.
    """
    return (
        prefixes.select("*", F.posexplode("prefix").alias("place", "token"))
        .withColumn("remaining", F.col("size") - F.col("place"))
        .withColumn("indexed", _is_indexed(least))
        .drop("prefix", "place")
    )


def _build_postings_with_counts(sets: DataFrame, least: Fraction) -> DataFrame:
    """Like :func:`_build_postings`, but with exact frequencies and each token's index entry count.

    This shuffles every token of every set, but it identifies the sets that have no rare tokens.
    """
    set_tokens = sets.withColumn("size", F.size("tokens")).select(
        "id", "size", F.explode("tokens").alias("token")
    )
    bitmaps = set_tokens.groupBy("id").agg(*_bitmap_aggregates())
    frequency_window = Window.partitionBy("id").orderBy("frequency", "token")
    remaining = F.col("remaining")
    size = F.col("size")
    prefixes = materialize(
        with_group_aggregates(set_tokens, ["token"], by="id", frequency=F.count("*"))
        .withColumn("remaining", size + 1 - F.row_number().over(frequency_window))
        .filter((F.col("frequency") > 1) & _meets_ratio(remaining, least, size))
        .withColumn("indexed", _is_indexed(least))
        .drop("frequency")
        .join(bitmaps, "id")
    )
    postings = with_group_aggregates(
        prefixes, ["token"], by="id", n_indexed=F.count_if("indexed")
    )
    return materialize(postings.filter(F.col("n_indexed") > 0))


def _is_indexed(least: Fraction) -> Column:
    return _meets_ratio(F.col("remaining"), 2 * least / (1 + least), F.col("size"))


def _bitmap_aggregates() -> list[Column]:
    return [
        F.expr(f"bit_xor({_token_bit_sql(word)}) AS bits{word}")
        for word in range(BITMAP_WORDS)
    ]


def _passes_overlap_filter(least: Fraction, *upper_bounds: str) -> Column:
    """Check whether the ``small`` and ``large`` bitmaps and the given bounds allow enough overlap."""
    total_size = F.col("small.size") + F.col("large.size")
    differing_bits = (
        F.bit_count(F.col(f"small.bits{word}").bitwiseXOR(F.col(f"large.bits{word}")))
        for word in range(BITMAP_WORDS)
    )
    max_overlap = F.least(
        *upper_bounds, F.shiftright(total_size - reduce(add, differing_bits), 1)
    )
    return _meets_ratio(max_overlap, least / (1 + least), total_size)


def _token_bit_sql(word: int) -> str:
    """Return SQL for the token's bit mask in the given bitmap word, or 0 if it maps to another word."""
    return f"IF(pmod(token >> 6, {BITMAP_WORDS}) = {word}, 1L << (token & 63), 0L)"


def _with_token_values(postings: DataFrame, values: DataFrame) -> DataFrame:
    """Left-join per-token values, broadcasting them when small to avoid shuffling the postings."""
    if values.count() <= BROADCAST_KEYS:
        return postings.join(F.broadcast(values), "token", "left")
    return salted_join(postings, values, ["token"], "left", by="id")


def _assign_token_blocks(postings: DataFrame) -> DataFrame:
    """Add each token's ``n_blocks`` and ``crowd`` (its dominant ``group``, if that is large enough).

    A token's postings are replicated to each of its blocks. The block count therefore scales with
    the token's share of all comparisons, which, unlike its entry count, does not grow with the data.
    """
    n_postings = F.col("n_postings").cast("double")
    n_indexed = F.col("n_indexed")
    is_large_group = F.isnotnull("group") & (n_indexed > CROWD_SIZE)
    dominant_group = F.max(
        F.when(
            is_large_group, make_struct(spared=n_postings * n_indexed, group="group")
        )
    )
    n_comparisons = F.sum(n_postings) * F.sum(n_indexed) - F.zeroifnull(
        dominant_group["spared"]
    )
    hot_tokens, metrics = materialize_and_measure(
        postings.groupBy("token", "group")
        .agg(F.count("*").alias("n_postings"), F.count_if("indexed").alias("n_indexed"))
        .groupBy("token")
        .agg(
            F.sum(n_indexed).alias("n_indexed"),
            dominant_group["group"].alias("crowd"),
            n_comparisons.alias("work"),
        )
        .filter(n_indexed > CROWD_SIZE),
        work=F.sum("work"),
    )
    n_tasks = F.col("work") / (metrics["work"] or 1) * estimate_task_count(postings)
    n_blocks = F.floor(F.least(n_tasks, n_indexed / BLOCK_SIZE)) + 1
    skewed_tokens = hot_tokens.select("token", "crowd", n_blocks.alias("n_blocks"))
    skewed_tokens = skewed_tokens.filter("crowd IS NOT NULL OR n_blocks > 1")
    return _with_token_values(postings.drop("crowd", "n_blocks"), skewed_tokens).fillna(
        1, "n_blocks"
    )


def _assign_single_block(postings: DataFrame) -> DataFrame:
    null_id = F.lit(None).cast(postings.schema["id"].dataType)
    return postings.withColumns(
        {"group": null_id, "crowd": null_id, "n_blocks": F.lit(1)}
    )


def _find_candidate_pairs(postings: DataFrame, least: Fraction) -> DataFrame:
    """Return the id pairs from different groups that pass all filters on at least one token.

    A token's dominant group (``crowd``) is indexed in negative-numbered blocks, which are probed
    only by postings outside that group.
    """
    in_dominant_group = F.col("group") == F.col("crowd")
    n_blocks = F.col("n_blocks")
    salt = F.pmod(F.xxhash64("id"), n_blocks)
    index_block = F.when(in_dominant_group, -1 - salt).otherwise(salt)
    probe_blocks = F.sequence(
        F.when(in_dominant_group | F.isnull("crowd"), 0).otherwise(-n_blocks),
        n_blocks - 1,
    )
    index_side = (
        postings.filter("indexed").withColumn("block", index_block).alias("small")
    )
    probe_side = postings.withColumn("block", F.explode(probe_blocks)).alias("large")

    is_ordered = F.expr(
        "small.size < large.size OR (small.size = large.size AND small.id < large.id)"
    )
    return (
        index_side.join(probe_side.hint("merge"), ["token", "block"])
        .filter(
            _passes_overlap_filter(least, "small.remaining", "large.remaining")
            & is_ordered
        )
        .filter("(small.group = large.group) IS NOT TRUE")
        .select("small.id", "large.id")
    )


def _verified(candidates: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    pairs = (
        candidates.toDF("a", "b")
        .filter("a != b")
        .select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"))
        .distinct()
        .join(sets.select("id", "tokens").toDF("id_a", "tokens_a"), "id_a")
        .join(sets.select("id", "tokens").toDF("id_b", "tokens_b"), "id_b")
    )
    intersection_size = F.col("both")
    union_size = F.size("tokens_a") + F.size("tokens_b") - intersection_size
    return (
        with_struct_fields(
            pairs, make_struct(both=F.size(F.array_intersect("tokens_a", "tokens_b")))
        )
        .filter(_meets_ratio(intersection_size, least, union_size))
        .select("id_a", "id_b", (intersection_size / union_size).alias("similarity"))
    )
