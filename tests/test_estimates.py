"""Evaluate the ML models on held-out data and check approximate quantiles against exact ranks."""

import math
import random
import re
import string
from collections import Counter
from datetime import datetime
from itertools import chain

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from sqlinlay.learning import links, refreshes, subjects
from sqlinlay.queries import history
from sqlinlay.queries.predictions import CUTOFF
from sqlinlay.sources.tables import Tables
from tests.brute_force.corpus import group_by_key
from tests.brute_force.results import get_valid_durations
from tests.support import assert_rows_equal, create_queries_df


@pytest.fixture(scope="module")
def large(spark, samples):
    return Tables(spark, str(samples / "sf0.1"))


def auc(positive_scores, negative_scores):
    return (
        np.sign(
            np.subtract.outer(np.array(positive_scores), np.array(negative_scores))
        ).mean()
        + 1
    ) / 2


def filter_from_cutoff(df, timestamp_col):
    return df.filter(f"{timestamp_col} >= TIMESTAMP_NTZ '{CUTOFF}'").distinct()


def unlabelled_runs(tables):
    runs_df = filter_from_cutoff(tables.runs, "started_at").select(
        "run_id", "query_path", "env"
    )
    return refreshes.with_feature_tokens(runs_df, tables.queries)


def test_link_model_meets_auc_threshold_and_scores_unlabelled_data_after_reload(
    large, store
):
    result = links.predict_query_links(
        large.reviews, large.queries, large.files, CUTOFF, store
    )
    rows_by_label = group_by_key(
        result.read("scores").collect(), lambda row: row.accepted
    )
    auc_score = auc(
        *([row.score for row in rows_by_label[label]] for label in (True, False))
    )
    assert auc_score >= 0.8
    assert result.read("quality").first().auc == pytest.approx(auc_score)

    pairs_df = filter_from_cutoff(large.reviews, "proposed_at").drop("accepted")
    features_df = links.with_link_features(pairs_df, large.queries, large.files)
    rescored_df = links.score(PipelineModel.load(result.tree("model")), features_df)
    assert_rows_equal(rescored_df, result.read("scores").drop("accepted").collect())


def test_failure_model_meets_auc_threshold_and_scores_unlabelled_data_after_reload(
    large, store
):
    result = refreshes.predict_refresh_failure(large.runs, large.queries, CUTOFF, store)
    rows_by_outcome = group_by_key(
        result.read("predictions").collect(), lambda row: row.outcome
    )
    auc_score = auc(
        *(
            [row.risk for row in rows_by_outcome[outcome]]
            for outcome in ("failed", "ok")
        )
    )
    assert auc_score >= 0.72
    assert result.read("quality").first().auc == pytest.approx(auc_score)

    rescored_df = refreshes.with_failure_risk(
        PipelineModel.load(result.tree("model")), unlabelled_runs(large)
    )
    assert_rows_equal(
        rescored_df, result.read("predictions").select(rescored_df.columns).collect()
    )


def test_duration_model_beats_median_baseline_and_scores_unlabelled_data_after_reload(
    large, store
):
    result = refreshes.predict_refresh_duration(
        large.runs, large.queries, CUTOFF, store
    )
    valid_runs = (
        result.read("predictions")
        .filter("outcome = 'ok' AND duration_ms >= 0")
        .collect()
    )
    error = np.mean(
        [
            abs(math.log1p(r.predicted_ms) - math.log1p(r.duration_ms))
            for r in valid_runs
        ]
    )
    metrics = result.read("quality").first()
    assert metrics.error == pytest.approx(error)
    assert error <= 0.8 * metrics.median_error

    model = PipelineModel.load(result.tree("model"))
    rescored_df = refreshes.with_predicted_duration(model, unlabelled_runs(large))
    assert_rows_equal(
        rescored_df, result.read("predictions").select(rescored_df.columns).collect()
    )


def test_all_rows_are_scored_with_empty_training_set(tables, store):
    early_cutoff = datetime(2000, 1, 1)
    n_runs = tables.runs.distinct().count()
    result = refreshes.predict_refresh_failure(
        tables.runs, tables.queries, early_cutoff, store
    )
    assert result.read("predictions").filter("risk BETWEEN 0 AND 1").count() == n_runs
    result = refreshes.predict_refresh_duration(
        tables.runs, tables.queries, early_cutoff, store
    )
    assert (
        result.read("predictions").filter("predicted_ms BETWEEN 0 AND 1e15").count()
        == n_runs
    )
    result = links.predict_query_links(
        tables.reviews, tables.queries, tables.files, early_cutoff, store
    )
    assert (
        result.read("scores").filter("score BETWEEN 0 AND 1").count()
        == tables.reviews.count()
    )


def generate_topic_files(spark):
    """Generate query files covering eight topics, with over 100,000 distinct terms in total."""
    rng = random.Random(1)

    def random_words(n):
        return ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(n)]

    topics = [random_words(400) for _ in range(8)]
    sqls = [
        " ".join(rng.sample(topics[n % 8], 350) + random_words(90)) for n in range(1200)
    ]
    return create_queries_df(
        spark, {f"R/queries/{n}.sql": sql for n, sql in enumerate(sqls)}
    )


@pytest.mark.parametrize("corpus", ["sample", "made up"])
def test_clusters_are_compact_under_exact_idf_weights(spark, samples, store, corpus):
    sample_df = Tables(spark, str(samples / "sf0.01")).queries
    queries_df = sample_df if corpus == "sample" else generate_topic_files(spark)
    result = subjects.cluster_queries(queries_df, store)
    cluster_by_path = dict(
        result.read("assignments").select("query_path", "cluster").collect()
    )
    terms_by_path = {
        row.query_path: set(re.findall(r"[^\W\d_]+", (row.sql_text or "").lower()))
        for row in queries_df.collect()
    }
    assert all(
        (cluster_by_path[path] is None) == (not terms)
        for path, terms in terms_by_path.items()
    )

    paths = [path for path in terms_by_path if terms_by_path[path]]
    doc_freqs = Counter(chain(*terms_by_path.values()))
    weights = {term: math.log(len(paths) / n) for term, n in doc_freqs.items()}
    stored_weights = dict(result.read("vocabulary").select("term", "weight").collect())
    assert stored_weights.keys() == weights.keys()
    assert np.allclose([*map(stored_weights.get, weights)], [*weights.values()])
    term_index = {term: n for n, term in enumerate(weights)}
    entries = [
        (n, term_index[term], weights[term])
        for n, path in enumerate(paths)
        for term in terms_by_path[path]
    ]
    rows, columns, values = map(np.array, zip(*entries))
    values /= np.sqrt(np.bincount(rows, values**2))[rows]

    def squared_distances_to_centroid(member_mask):
        centroid = np.bincount(columns, values * member_mask[rows]) / member_mask.sum()
        return (
            1 - 2 * np.bincount(rows, values * centroid[columns]) + centroid @ centroid
        )

    labels = np.array([cluster_by_path[path] for path in paths])
    distances = np.array(
        [squared_distances_to_centroid(labels == cluster) for cluster in range(8)]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95
    assert (
        labels.choose(distances).sum()
        <= 0.9 * squared_distances_to_centroid(labels >= 0).sum()
    )

    sizes = [(cluster, int(n), 10) for cluster, n in enumerate(np.bincount(labels))]
    assert_rows_equal(
        result.read("clusters").selectExpr("cluster", "n_files", "size(terms)"), sizes
    )
    reassigned_df = subjects.assign_clusters(
        subjects.SubjectModel.load(result), subjects.with_terms(queries_df)
    )
    assert_rows_equal(
        reassigned_df.select("query_path", "cluster"), cluster_by_path.items()
    )


@pytest.mark.parametrize("sqls", [[None, "1 + 1"], ["SELECT a", "select  A, a", ""]])
def test_clustering_handles_fewer_documents_than_clusters(spark, store, sqls):
    queries_df = create_queries_df(
        spark, {f"R/queries/{n}.sql": sql for n, sql in enumerate(sqls)}
    )
    assignments_df = (
        subjects.cluster_queries(queries_df, store)
        .read("assignments")
        .select("cluster")
    )
    assert_rows_equal(
        assignments_df, [(0 if "a" in (sql or "") else None,) for sql in sqls]
    )


def test_duration_quantiles_are_within_rank_error(spark, data_dir, expected):
    groups = group_by_key(
        expected.rows("refresh_runs"), lambda run: (run.report, run.env)
    )
    rows = history.refresh_duration_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in rows} == {
        key for key, runs in groups.items() if get_valid_durations(runs)
    }
    for report, env, n, *estimates in rows:
        sorted_durations = get_valid_durations(groups[report, env])
        assert n == len(sorted_durations)
        for q, estimate in zip((0.5, 0.95, 0.99), estimates):
            low = math.floor((q - 0.01) * n)
            high = math.ceil((q + 0.01) * n)
            assert estimate in sorted_durations[max(low - 1, 0) : high]
