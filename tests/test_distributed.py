"""Tests for the distributed primitives: skewed joins, timelines, graphs and similarity joins."""

import random
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sqlinlay.distributed import graphs, similarity, skew, timeline
from sqlinlay.functions.times import timestamp_literal
from sqlinlay.operators.revisions import trace_revision_origins
from tests.brute_force.results import find_connected_components
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    get_query_plan,
    settings,
    shuffled_rows,
    written_plans,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(0, 40_000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per iteration of a graph algorithm."""
    calls = []
    original_fn = graphs.materialize_and_measure

    def materialize_spy(df, **metrics):
        calls.append(df)
        return original_fn(df, **metrics)

    monkeypatch.setattr(graphs, "materialize_and_measure", materialize_spy)
    return calls


def max_partition_fraction(df):
    sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).agg(F.count("n")).collect()
    ]
    return max(sizes) / sum(sizes)


def create_edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "node long, target long")


def test_salting_spreads_hot_key_across_partitions(spark, hot_rows):
    counts_df = hot_rows.groupBy("key").agg(F.count("*").alias("n"))
    with settings(spark, NO_BROADCAST_CONF):
        unsalted_df = hot_rows.join(counts_df, "key")
        assert max_partition_fraction(unsalted_df) > 0.5
        for joined_df in (
            skew.salted_join(hot_rows, counts_df, ["key"], by="id"),
            skew.salted_lookup_join(hot_rows, counts_df, ["key"], by="id"),
            skew.with_group_aggregates(hot_rows, ["key"], by="id", n=F.count("*")),
        ):
            assert max_partition_fraction(joined_df) < 0.3
            assert_rows_equal(joined_df, unsalted_df.collect())


def test_aqe_can_split_skewed_partitions_of_salted_join(spark, hot_rows):
    counts_df = hot_rows.groupBy("key").count()
    aggressive_skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, NO_BROADCAST_CONF | aggressive_skew_conf):
        assert "skew=true" not in get_final_plan(hot_rows.join(counts_df, "key"))
        salted_df = skew.salted_join(hot_rows, counts_df, ["key"], by="id", ways=2)
        assert "skew=true" in get_final_plan(salted_df)


def test_salted_join_broadcasts_only_if_replicated_table_fits_threshold(
    spark, hot_rows
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        for n_keys, expect_broadcast in {100: True, 1000: False}.items():
            joined_df = skew.salted_join(
                hot_rows, spark.range(n_keys).toDF("key"), ["key"], by="id"
            )
            assert ("Broadcast" in get_query_plan(joined_df)) == expect_broadcast


@pytest.mark.parametrize("broadcast_keys", [0, skew.BROADCAST_KEYS])
def test_block_join_replicates_only_hot_keys(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(skew, "ROWS_PER_BLOCK", 8)
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    key_expr = (
        "CASE WHEN id < 100 THEN 'hot' WHEN id < 300 THEN string(id % 50) END AS key"
    )
    left, right = (
        spark.range(400).selectExpr(key_expr, f"id AS {name}") for name in "nm"
    )
    assert_rows_equal(skew.find_hot_keys(left, right, "key").select("key"), [("hot",)])
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = skew.skewed_block_join(left, right, "key", by=("n", "m"))
        assert max_partition_fraction(joined_df) < 0.3
        assert_rows_equal(joined_df, left.join(right, "key").collect())

        unskewed_df = skew.skewed_block_join(
            left.filter("key != 'hot'"), right, "key", by=("n", "m")
        )
        assert get_query_plan(unskewed_df).count(
            "Exchange"
        ) == 2 and "Generate" not in get_query_plan(unskewed_df)
        assert unskewed_df.count() == 800


def test_running_aggregates_match_window_functions(spark):
    rng = random.Random(2)
    rows = [
        (
            n,
            rng.choice("aaab"),
            datetime(2026, 1, 1) + timedelta(minutes=20 * rng.randrange(50)),
            v,
        )
        for n in range(1000)
        for v in [rng.choice([None, rng.randrange(10**6)])]
    ]
    df = spark.createDataFrame(rows, "id int, key string, at timestamp_ntz, value long")
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("at", "id")
    actual_df = timeline.with_running_aggregates(
        df,
        ["key"],
        ["at", "id"],
        total=timeline.before(F.sum, value),
        least=timeline.after(F.min, value),
    )
    expected_df = df.select(
        "*",
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert_rows_equal(actual_df, expected_df.collect())


def test_as_of_join_spreads_single_key_and_timestamp_across_partitions(spark):
    noon, night = (timestamp_literal(datetime(2026, 1, 1, hour)) for hour in (12, 23))
    df = spark.range(40_000).withColumns(
        {"key": F.lit(None).cast("string"), "at": noon}
    )
    event = F.struct(F.when(F.col("id") < 2, noon).otherwise(night), "id").alias("n")
    events_df = df.filter("id < 4").select("key", event)
    cases = {(False, True): 1, (False, False): None, (True, True): 0, (True, False): 2}
    with settings(spark, NO_BROADCAST_CONF):
        for (later, inclusive), expected_id in cases.items():
            joined_df = timeline.as_of_join(
                df, events_df, ["key"], "at", later=later, inclusive=inclusive
            )
            assert_rows_equal(
                joined_df.groupBy("n.id").count(), [(expected_id, 40_000)]
            )
        assert max_partition_fraction(joined_df) < 0.5


def test_long_chains_and_cycles_converge_in_few_iterations(spark, passes):
    n = 1500
    chain_edges = [(node, node - 1) for node in range(1, n)]
    cyclic_edges = [(-1, -2), (-2, -3), (-3, -1), (-4, -1), (-5, -5)]
    edges_df = create_edges_df(spark, chain_edges + cyclic_edges)

    assert_rows_equal(
        graphs.find_chain_roots(edges_df), [(node, 0, node) for node in range(1, n)]
    )
    expected_longest = [(node, node if node >= 0 else None) for node in range(-5, n)]
    assert_rows_equal(graphs.longest_paths(edges_df), expected_longest)
    expected_shortest = [(node, 7, node) for node in range(n)]
    expected_shortest += [(-1, 8, 0), (-2, 8, 2), (-3, 8, 1), (-4, 8, 1)]
    assert_rows_equal(
        graphs.shortest_paths(edges_df, create_edges_df(spark, [(0, 7), (-1, 8)])),
        expected_shortest,
    )
    assert len(passes) <= 36


def test_trace_revision_origins_avoids_broadcast(spark):
    revisions_df = spark.range(200).selectExpr(
        "id AS revision_id",
        "IF(id % 10 = 0, NULL, id - 1) AS parent_id",
        "string(id) query_path",
    )
    with written_plans() as plans:
        origins_df = trace_revision_origins(revisions_df)
    assert_rows_equal(
        origins_df, [(n, n - n % 10, str(n - n % 10), n % 10, True) for n in range(200)]
    )
    assert plans and "Broadcast" not in "".join([*plans, get_final_plan(origins_df)])


@pytest.mark.parametrize("spare_routes", [0, 10_000])
def test_longest_and_shortest_paths_in_branching_dag(spark, monkeypatch, spare_routes):
    monkeypatch.setattr(graphs, "SPARE_ROUTES", spare_routes)
    rng = random.Random(4)
    edges = {
        (node, rng.randrange(node))
        for node in range(1, 80)
        for _ in range(rng.randint(1, 3))
    }
    longest, shortest = {0: 0}, {0: 0}
    for node, target in sorted(edges):
        longest[node] = max(longest.get(node, 0), longest[target] + 1)
        shortest[node] = min(shortest.get(node, 80), shortest[target] + 1)
    edges_df = create_edges_df(spark, sorted(edges))
    assert_rows_equal(graphs.longest_paths(edges_df), longest.items())
    shortest_df = graphs.shortest_paths(edges_df, create_edges_df(spark, [(0, 0)]))
    assert_rows_equal(shortest_df.drop("goal"), shortest.items())


def test_connected_components_of_shuffled_chain_star_and_random_edges(spark):
    rng = random.Random(6)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (400, 400),
    ]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(150)]
    groups = find_connected_components(range(1000), edges)
    labels = [
        (node, min(group)) for node, group in groups.items() if node != min(group)
    ]
    assert_rows_equal(
        graphs.connected_components(create_edges_df(spark, edges)), labels
    )


def test_edges_to_hub_node_are_spread_across_partitions(spark):
    n = 20_000
    star_df = spark.range(1, n + 1).selectExpr(
        "id AS node", f"id DIV {n + 1} AS component"
    )
    with settings(spark, NO_BROADCAST_CONF):
        file_names_df = graphs.find_chain_roots(star_df.toDF("node", "target")).select(
            F.input_file_name()
        )
        sizes = [
            size
            for _, size in file_names_df.toDF("file").groupBy("file").count().collect()
        ]
        assert sum(sizes) == n and max(sizes) < n / 2
        relabeled_df = graphs.relabel(star_df, create_edges_df(spark, [(0, -1)]))
        assert (
            max_partition_fraction(relabeled_df.withColumnRenamed("component", "n"))
            < 0.5
        )
        assert_rows_equal(relabeled_df.groupBy("component").count(), [(-1, n)])


@pytest.mark.parametrize(("threshold", "block_size"), [(0.8, 4), (0.5, 1000)])
def test_similarity_joins_match_brute_force(spark, monkeypatch, threshold, block_size):
    monkeypatch.setattr(similarity, "BLOCK_SIZE", block_size)
    monkeypatch.setattr(similarity, "CROWD_SIZE", block_size)
    rng = random.Random(8)
    vocabulary = [rng.getrandbits(64) - 2**63 for _ in range(60)]
    base_sets = [rng.sample(vocabulary, rng.randint(0, 25)) for _ in range(12)]
    sets = {
        n: {t for t in rng.choice(base_sets) if rng.random() > 0.1}
        | {*rng.sample(vocabulary, n % 3)}
        for n in range(300)
    }
    pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if sets[a] & sets[b]
    ]
    pairs = [pair for pair in pairs if pair[2] >= threshold]
    rows = [(n, list(tokens)) for n, tokens in sets.items()]
    df = spark.createDataFrame(rows, "id int, tokens array<long>")
    assert_rows_equal(similarity.find_similar_pairs(df, threshold), pairs)
    approx_pairs = set(
        map(tuple, similarity.find_approx_similar_pairs(df, threshold).collect())
    )
    assert approx_pairs <= set(pairs) and len(approx_pairs) >= 0.95 * len(pairs)

    groups = find_connected_components(sets, [pair[:2] for pair in pairs])
    labels = [
        (node, min(group)) for node, group in groups.items() if node != min(group)
    ]
    assert_rows_equal(similarity.find_similar_groups(df, threshold), labels)


def test_near_duplicates_are_grouped_without_all_pairs_comparison(spark, monkeypatch):
    n = 3000
    candidate_counts = []
    original_verify = similarity._verified

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(similarity, "_verified", verify_spy)
    tokens = F.expr(
        "transform(array_append(sequence(-30L, -1L), id), word -> xxhash64(word))"
    )
    groups_df = similarity.find_similar_groups(
        spark.range(n).withColumn("tokens", tokens), 0.8
    )
    assert_rows_equal(groups_df, [(node, 0) for node in range(1, n)])
    assert sum(candidate_counts) < 10 * n


def generate_dissimilar_sets(spark, n, n_tokens):
    """Generate token sets from a vocabulary so small that even their rarest tokens are common."""
    rng = random.Random(10)
    vocabulary = [rng.getrandbits(64) - 2**63 for _ in range(4 * n_tokens)]
    rows = [(set_id, rng.sample(vocabulary, n_tokens)) for set_id in range(n)]
    return spark.createDataFrame(rows, "id int, tokens array<long>")


def test_sets_sharing_only_common_tokens_are_pruned_before_verification(
    spark, monkeypatch
):
    n = 2000
    candidate_counts = []
    original_verify = similarity._verified

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(similarity, "_verified", verify_spy)
    assert similarity.find_similar_groups(
        generate_dissimilar_sets(spark, n, 40), 0.8
    ).isEmpty()
    assert sum(candidate_counts) < n / 10


def test_grouping_shuffles_only_prefix_tokens_with_little_replication(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "BLOCK_SIZE", 10)
    n, n_tokens = 2000, 40
    with settings(spark, NO_BROADCAST_CONF), shuffled_rows(spark) as counts:
        assert similarity.find_similar_groups(
            generate_dissimilar_sets(spark, n, n_tokens), 0.8
        ).isEmpty()
    assert 0 < max(counts) < n * n_tokens / 2


def test_token_counter_collisions_do_not_drop_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "COUNTERS", 4)
    originals_df = generate_dissimilar_sets(spark, 100, 40)
    near_duplicates_df = originals_df.selectExpr(
        "id + 100", "reverse(slice(tokens, 1, 32))"
    )
    pairs_df = similarity.find_similar_pairs(
        originals_df.union(near_duplicates_df), 0.8
    )
    assert_rows_equal(pairs_df, [(n, n + 100, 0.8) for n in range(100)])
