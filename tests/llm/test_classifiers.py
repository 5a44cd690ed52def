"""Test the toxicity and quality classifiers on held-out accuracy. Abusive texts are synthetic."""

import math
import random
import re
import zlib
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sqlinlay.llm import quality, queries, toxicity
from sqlinlay.llm.batches import combine_hashes
from sqlinlay.llm.label_model import fit_label_model
from sqlinlay.llm.voters import VOTERS
from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text

QUERIES = {
    "toxic": (queries.toxicity_scores, 3, 1, 0.7),
    "quality": (queries.quality_scores, 5, 0, 0.3),
}
TRAINERS = {"toxic": toxicity.train_toxicity, "quality": quality.train_quality}


@pytest.mark.parametrize("label", QUERIES)
def test_predicts_held_out_documents_without_label_leakage(
    spark, samples, tmp_path, label
):
    query, n_folds, fold, threshold = QUERIES[label]
    labels_df = spark.read.parquet(str(samples / "sf0.1/labels.parquet"))
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % n_folds == fold
    flipped_label = F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    labels_df.withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(samples / "sf0.1/documents.parquet")

    rows = query(spark, str(tmp_path)).join(labels_df, "doc_id", "left").collect()
    assert len(rows) == 10_000
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % n_folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    for y_true in (0, 1):
        correct = [
            row.predicted == y_true
            for row in rows
            if row.held_out and row[label] == y_true
        ]
        assert np.mean(correct) > 0.9
    # Exclude label noise: some low-quality documents are labelled toxic for words they no longer contain.
    reliable_rows = [
        row
        for row in rows
        if row.held_out and (label == "quality" or row.quality or not row.toxic)
    ]
    for y_true in (0, 1):
        correct = [
            row.predicted == y_true for row in reliable_rows if row[label] == y_true
        ]
        assert np.mean(correct) > 0.95


@pytest.mark.parametrize("label", TRAINERS)
def test_handles_edge_case_rows_and_labels(spark, label):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 30) + " zzyx zzyxa" * (n % 4 == 0)) for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(160)]
    labels += [
        (0, 1),
        (0, 0),
        (None, 1),
        (170, None),
        (9000, 0),
        (9001, 0),
        (9004, 0),
        (777, 1),
    ]
    docs_df = create_documents_df(spark, rows + make_edge_case_rows())
    model = TRAINERS[label](
        docs_df, spark.createDataFrame(labels, "doc_id long, label int")
    )
    scored = docs_df.select("doc_id", model.score().alias("chance")).collect()
    assert len(scored) == len(rows + make_edge_case_rows()) and all(
        0 <= row.chance <= 1 for row in scored
    )
    assert {row.doc_id for row in scored if row.chance > 0.5} == set(range(0, 200, 4))
    assert len({row.chance for row in scored if row.doc_id in (9000, 9001, 9002)}) == 1


@pytest.mark.parametrize(
    ("label", "wanted"), [("toxic", (0, 0.2)), ("quality", (0.5, 0.5))]
)
def test_training_on_empty_tables(spark, label, wanted):
    empty_df = create_documents_df(spark, [])
    model = TRAINERS[label](
        empty_df, spark.createDataFrame([], "doc_id long, label int")
    )
    assert empty_df.select(model.score()).isEmpty()
    score = (
        create_documents_df(spark, [(1, "some text")]).select(model.score()).first()[0]
    )
    assert wanted[0] <= score <= wanted[1]


def collect_scores(spark, model, texts):
    scored_df = create_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", model.score()
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_toxicity_score_matches_reference_logistic_model(spark):
    rng = random.Random(3)
    stems = ("idi", "you ", "été")
    fragments = "You are an|idiot|IDIOTS,|jerky|shut up|“loser”|sh!t|GO AWAY!!|Été|trash.".split(
        "|"
    )
    texts = [" ".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(200)]
    weights = np.random.default_rng(3).normal(size=1 + len(VOTERS) + len(stems))

    def reference_score(text):
        def count_hits(prefixes):
            return sum(
                f"{x} ".startswith(prefixes) for x in re.findall(r"\w+", text.lower())
            )

        votes = (
            re.search(x.pattern, text, re.A) if x.pattern else count_hits(x.stems)
            for x in VOTERS
        )
        features = [
            1,
            *map(bool, votes),
            *(math.log2(1 + count_hits(stem)) for stem in stems),
        ]
        return 1 / (1 + math.exp(-weights @ features))

    model = toxicity.ToxicityModel(VOTERS, None, stems, weights)
    assert collect_scores(spark, model, texts) == pytest.approx(
        list(map(reference_score, texts))
    )


def test_quality_score_matches_reference_softmax_over_mean_embedding(spark):
    rng = np.random.default_rng(4)
    shift = 64 - quality.BUCKET_BITS
    shapes = (1 << quality.BUCKET_BITS, 3), (3, 2), 2
    model = quality.QualityModel(*(rng.normal(size=shape) for shape in shapes))
    texts = [
        "a",
        "so so\tÉté 😀😀",
        *(generate_text(random.Random(n), n) for n in range(1, 40)),
    ]

    def hash_ngram(ngram):
        return (
            (hash_ngram(ngram[:-1]) + ord(ngram[-1])) * 0x9E3779B97F4A7C15 % 2**64
            if ngram
            else 0
        )

    def reference_score(text):
        unigrams = [xxhash.xxh3_64_intdigest(word.encode()) for word in text.split()]
        bigrams = [
            combine_hashes(np.uint64([a]), b)[0] * (a != b)
            for a, b in pairwise(unigrams)
        ]
        char_ngrams = [
            hash_ngram(f"<{word}>"[start : start + length])
            for word in text.split()
            for length in quality.NGRAM_LENGTHS
            for start in range(len(word) + 3 - length)
        ]
        mean = model.embeddings[
            [int(x) >> shift for x in unigrams + bigrams + char_ngrams]
        ].mean(axis=0)
        negative, positive = np.exp(mean @ model.output + model.bias)
        return positive / (negative + positive)

    assert collect_scores(spark, model, texts) == pytest.approx(
        list(map(reference_score, texts))
    )


def test_weak_supervision_learns_words_outside_voter_lexicons(spark):
    rng = random.Random(2)
    toxic_phrases = [
        "you are an idiot",
        "stupid “loser”",
        "worthless scum",
        "shut up, moron",
        "pathetic trash",
    ]
    rows = [(n, generate_text(rng, 40)) for n in range(600)]
    rows += [
        (-n, f"{generate_text(rng, 30)} {rng.choice(toxic_phrases)} grubwit grubwit")
        for n in range(1, 100)
    ]
    docs_df = create_documents_df(spark, rows)
    model = toxicity.train_toxicity(docs_df)
    assert {
        row.doc_id for row in toxicity.drop_toxic(docs_df, model, 0.7).collect()
    } == set(range(600))
    unseen_df = create_documents_df(spark, [(1, "what a grubwit, a real grubwit")])
    assert unseen_df.select(model.score()).first()[0] > 0.7


def test_label_model_recovers_accuracies_and_dependency_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(50_000) < 0.2
    rates = np.where(y_true[:, None], [0.7, 0.6, 0.5, 0.3], [0.01, 0.02, 0.05, 0.2])
    votes = rng.random(rates.shape) < rates
    votes = np.hstack([votes, votes[:, 3:] & (rng.random((len(votes), 1)) < 0.9)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), np.full(5, 0.6)
    )
    assert model.prevalence == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [y_true[mask].mean() for mask in votes.T], abs=0.03
    )
    assert model.parents[4] == 3 or model.parents[3] == 4
    assert model.correlations[3, 4] > 0.8 > 0.05 > abs(model.correlations[0, 1])
    assert model.posterior(np.array([[0, 0, 0, 1, 1]]))[0] < 0.1


def test_unlabelled_rows_do_not_override_labels_of_same_vote_pattern():
    """Four language lexicons are mutually exclusive, which a dependency forest cannot model."""
    toxic_patterns = np.hstack([np.eye(4), np.ones((4, 3))])
    patterns = np.vstack([toxic_patterns, np.zeros((1, 7))] * 2)
    counts = np.outer([1, 30], [900, 150, 150, 150, 12_000]).ravel()
    labels = np.append([1, 1, 1, 1, 0], np.full(5, np.nan))
    model = fit_label_model(patterns, counts, labels, np.full(7, 0.7))
    assert model.posterior(patterns[:5]) == pytest.approx(labels[:5], abs=0.01)
