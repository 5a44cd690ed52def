"""A fastText-style quality classifier using supervised subword embeddings.

A text is represented by the mean embedding of its hashed words, word bigrams and character n-grams,
which a softmax layer maps to class probabilities (Joulin et al., 2017). The embeddings and output
layer are trained jointly with stochastic gradient descent. Scoring is one pass with no shuffle, and
each distinct word is looked up once per chunk.
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from sqlinlay.llm import batches
from sqlinlay.llm.corpus import sample_texts, limit_total_chars

BUCKET_BITS = 19
NGRAM_LENGTHS = (3, 4, 5)

# All bigrams of two identical words share this bucket, so the model can learn repetition.
_REPEATED_WORD = 0


class TrainingConfig(NamedTuple):
    """Sampling limits and hyperparameters for training.

    The sample holds at most ``max_examples`` untruncated texts and ``max_chars`` characters in
    total. Training runs for ``epochs`` epochs, or more if that gives fewer than ``min_steps`` steps.
    """

    max_examples: int = 4_000
    max_chars: int = 16_000_000
    dimensions: int = 8
    epochs: int = 4
    min_steps: int = 4_000
    learning_rate: float = 0.2
    seed: int = 0


class QualityModel(NamedTuple):
    embeddings: np.ndarray  # shape: (buckets, dimensions)
    output: np.ndarray  # shape: (dimensions, classes)
    bias: np.ndarray

    def score(self, text: Column | str = "text", label: int = 1) -> Column:
        """Return the probability of ``label`` for the full text.

        Null and wordless texts get the class prior. A very long text needs less than twenty times
        its size in task memory.
        """
        # The output layer is linear, so executors only need its product with the embeddings.
        logits = np.ascontiguousarray((self.embeddings @ self.output).T)
        bias = self.bias
        return batches.map_texts(
            lambda texts: pa.array(_predict_proba(logits, bias, texts)[:, label]),
            "double",
            text,
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_classes: int = 2,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a quality classifier on ``(doc_id, text)`` rows.

    ``labels`` has two columns: the document id and its zero-based class. Null ids and null or
    out-of-range labels are skipped. Duplicate ids count once, and other columns of ``docs`` are
    ignored. With no training examples, the model predicts a uniform distribution for every text.
    """
    labels = labels.toDF("doc_id", "label")
    labels = labels.filter(labels["label"].between(0, n_classes - 1))
    sample = sample_texts(docs, labels, training.max_examples, training.seed)
    table = (
        limit_total_chars(sample, training.max_chars, training.seed)
        .toArrow()
        .sort_by("doc_id")
    )
    # Use small chunks: materializing every n-gram of a text takes far more memory than scoring it.
    chunks = batches.iter_chunks(
        table["text"].combine_chunks(), batches.CHUNK_BYTES // 16
    )
    feature_bags = chain.from_iterable(map(_iter_bucket_weights, chunks))
    examples = [
        (*bag, label) for bag, label in zip(feature_bags, table["target"].to_pylist())
    ]
    return _fit_sgd(examples, n_classes, training)


def _fit_sgd(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    n_classes: int,
    training: TrainingConfig,
) -> QualityModel:
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((1 << BUCKET_BITS, training.dimensions), np.float32)
    output = rng.normal(0, training.dimensions**-0.5, (training.dimensions, n_classes))
    class_counts = 1.0 + np.bincount(
        [label for *_, label in examples], minlength=n_classes
    )
    bias = np.log(class_counts / class_counts.sum())
    epochs = (
        max(training.epochs, training.min_steps // len(examples)) if examples else 0
    )
    order = [row for _ in range(epochs) for row in rng.permutation(len(examples))]
    # View each embedding row as a single element, which makes write-back several times faster.
    row_view = embeddings.view(f"V{embeddings.strides[0]}")[:, 0]
    for step, row in enumerate(order):
        buckets, weights, label = examples[row]
        if not len(buckets):
            continue
        bucket_embeddings = embeddings.take(buckets, axis=0)
        mean = weights @ bucket_embeddings
        error = _softmax(mean @ output + bias)
        error[label] -= 1
        error *= training.learning_rate * (1 - step / len(order))
        # Normalize by the sum of squared weights so that an update moves the mean embedding
        # equally far for long and short texts.
        bucket_embeddings -= np.outer(
            weights / (weights @ weights), (output @ error).astype(np.float32)
        )
        row_view[buckets] = bucket_embeddings.view(row_view.dtype)[:, 0]
        output -= np.outer(mean, error) / (1 + mean @ mean)
    return QualityModel(embeddings, output.astype(np.float32), bias)


class _Features(NamedTuple):
    words: batches.TokenizedTexts
    word_buckets: (
        np.ndarray
    )  # buckets of each distinct word and its n-grams, concatenated by word
    word_offsets: np.ndarray
    pair_buckets: np.ndarray
    pair_rows: np.ndarray

    def totals(
        self, word_values: np.ndarray, pair_values: np.ndarray | None
    ) -> np.ndarray:
        n_texts = self.words.n_texts
        word_totals = np.bincount(self.words.rows, word_values[self.words.ids], n_texts)
        return word_totals + np.bincount(self.pair_rows, pair_values, n_texts)

    def counts(self) -> np.ndarray:
        return np.maximum(
            1, self.totals(np.diff(self.word_offsets).astype(float), None)
        )


def _extract_features(texts: pa.Array) -> _Features:
    words = batches.split_words(texts, batches.PRESERVE_CASE)
    word_hashes = batches.hash_strings(words.vocabulary)
    chars, offsets = batches.to_code_points(
        batches.wrap_texts(words.vocabulary, "<", ">")
    )
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(chars))
    # One row per character: the n-grams starting there, plus the whole word at its first character.
    buckets = np.zeros((len(chars), len(NGRAM_LENGTHS) + 1), np.int32)
    is_valid = np.zeros(buckets.shape, bool)
    buckets[offsets[:-1], -1], is_valid[offsets[:-1], -1] = (
        _hash_to_bucket(word_hashes),
        True,
    )
    hashes = np.zeros(len(chars), np.uint64)
    bucket_counts = np.ones(len(word_hashes), np.int64)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes = (hashes + np.roll(chars, 1 - length)) * np.uint64(0x9E3779B97F4A7C15)
        if length in NGRAM_LENGTHS:
            column = NGRAM_LENGTHS.index(length)
            buckets[:, column], is_valid[:, column] = (
                _hash_to_bucket(hashes),
                remaining_chars >= length,
            )
            bucket_counts += np.maximum(0, np.diff(offsets) - length + 1)

    is_pair = words.rows[1:] == words.rows[:-1]
    first = words.ids[:-1][is_pair]
    second = words.ids[1:][is_pair]
    pair_buckets = _hash_to_bucket(
        batches.combine_hashes(word_hashes[first], word_hashes[second])
    )
    pair_buckets[first == second] = _REPEATED_WORD
    offsets = batches.counts_to_offsets(bucket_counts)
    return _Features(
        words, buckets[is_valid], offsets, pair_buckets, words.rows[1:][is_pair]
    )


def _iter_bucket_weights(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over each text's distinct buckets and their weights in its mean embedding."""
    features = _extract_features(texts)
    word_ids = features.words.ids
    offsets = features.word_offsets
    bucket_counts = np.diff(offsets)[word_ids]
    rows = np.concatenate(
        [np.repeat(features.words.rows, bucket_counts), features.pair_rows]
    )
    word_buckets = features.word_buckets[
        batches.concat_ranges(offsets[word_ids], bucket_counts)
    ]
    keys = rows << BUCKET_BITS | np.concatenate([word_buckets, features.pair_buckets])
    keys, key_counts = np.unique(keys, return_counts=True)
    rows, buckets = np.divmod(keys, 1 << BUCKET_BITS)
    weights = (key_counts / features.counts()[rows]).astype(np.float32)
    split_indices = np.searchsorted(rows, np.arange(1, len(texts)))
    return zip(
        np.split(buckets.astype(np.int32), split_indices),
        np.split(weights, split_indices),
    )


def _predict_proba(logits: np.ndarray, bias: np.ndarray, texts: pa.Array) -> np.ndarray:
    features = _extract_features(texts)
    logit_sums = [
        features.totals(
            np.add.reduceat(
                class_logits[features.word_buckets],
                features.word_offsets[:-1],
                dtype=float,
            ),
            class_logits[features.pair_buckets],
        )
        for class_logits in logits
    ]
    return _softmax(np.stack(logit_sums, axis=1) / features.counts()[:, None] + bias)


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
