"""Toxicity scoring with weak supervision.

1. If labels are available, induce lexicons from the toxic documents that the given voters miss.
2. Apply every voter (labeling function) to every document and count the vote patterns in Spark.
3. Fit a generative label model on those counts to estimate voter accuracies and correlations.
4. Train a linear classifier over word stems and votes on the posterior labels, so that it
   generalizes to words outside the lexicons.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.llm import batches
from sqlinlay.llm.corpus import sample_texts
from sqlinlay.llm.label_model import LabelModel, fit_label_model, sigmoid
from sqlinlay.llm.voters import VOTERS, Voter, cast_votes, count_stems, normalize_words
from sqlinlay.sources.scratch import materialize

STEM_LENGTHS = range(3, 9)
N_INDUCED_LEXICONS = 4

# Bounds the vote pattern counts to at most 3 * 2 ** MAX_VOTERS rows.
MAX_VOTERS = 20

# Per-document cap on a stem's count, and the minimum log-likelihood ratio to add it to a lexicon.
MAX_STEM_OCCURRENCES = 3
SIGNIFICANCE_THRESHOLD = 14.0

_L2_PENALTY = 0.1


class ToxicityModel(NamedTuple):
    voters: tuple[Voter, ...]
    label_model: LabelModel
    stems: tuple[str, ...]
    weights: np.ndarray  # ordered as intercept, votes, stems

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string.

        A very long text needs about eight times its byte size in task memory.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            design_matrix = _build_design_matrix(
                _extract_features(self.voters, self.stems, texts)
            )
            return pa.array(sigmoid((design_matrix * self.weights).sum(axis=1)))

        return batches.map_texts(predict_proba, "double", text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = VOTERS,
    *,
    max_examples: int = 20_000,
    max_stems: int = 256,
) -> ToxicityModel:
    """Train a model on ``(doc_id, text)`` rows and optional two-column ``labels`` (id, 0/1 label).

    The label model is fitted on the votes for all documents and on all labels. The lexicons and the
    classifier each use at most ``max_examples`` documents and the top ``max_stems`` stems by
    significance.

    Null labels are treated as unknown, and conflicting labels for an id resolve to the maximum.
    Rows with a null id are voted on but never sampled. Duplicate rows all contribute votes. Extra
    columns are ignored. Empty input yields a model based on each voter's prior ``trust``.
    """
    if len(voters) + N_INDUCED_LEXICONS + 3 > MAX_VOTERS:
        raise ValueError(
            f"at most {MAX_VOTERS - N_INDUCED_LEXICONS - 3} voters can be given"
        )
    if labels is None:
        labels = docs.select("doc_id", F.lit(0)).limit(0)
    labels = labels.toDF("doc_id", "label").groupBy("doc_id")
    labels = labels.agg(
        F.max(F.col("label").cast("int") > 0).cast("double").alias("label")
    )
    induced_stems = _induce_stems(
        sample_texts(docs, labels, max_examples), voters, max_stems
    )
    voters = _with_derived_voters(voters, induced_stems)

    votes_df = materialize(docs.select("doc_id", _pack_votes(voters).alias("ballot")))
    patterns = (
        votes_df.join(labels, "doc_id", "left").groupBy("ballot", "label").count()
    )
    patterns = patterns.toArrow().sort_by(
        [("ballot", "ascending"), ("label", "ascending")]
    )
    prior_accuracies = np.array([voter.trust for voter in voters])
    label_model = fit_label_model(
        _unpack_votes(patterns["ballot"].to_numpy(), len(voters)),
        patterns["count"].to_numpy(),
        patterns["label"].to_numpy(),
        prior_accuracies,
    )

    def posterior(bitmasks: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posterior(_unpack_votes(bitmasks.to_numpy(), len(voters)))
        )

    posteriors_df = votes_df.select(
        "doc_id", F.arrow_udf(posterior, "double")("ballot").alias("chance")
    )
    # Materialize first, because chained Python steps would each hold their own Python worker.
    sample_df = sample_texts(docs, materialize(posteriors_df), max_examples, seed=1)
    stems = _select_significant_stems(sample_df, max_stems)
    weights = _fit_classifier(*_collect_examples(sample_df, voters, stems), label_model)
    return ToxicityModel(voters, label_model, stems, weights)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, keeping all columns. Needs no shuffle."""
    return docs.filter(model.score() < threshold)


def _induce_stems(
    sample_df: DataFrame, voters: Sequence[Voter], max_stems: int
) -> list[str]:
    """Select stems by greedy set cover over the toxic texts that the voters miss."""
    stems = _select_significant_stems(sample_df, max_stems)
    features, targets, counts = _collect_examples(sample_df, voters, stems)
    votes, stem_counts = np.hsplit(
        np.minimum(features, MAX_STEM_OCCURRENCES).astype(float), [len(voters)]
    )
    toxic = counts * targets
    clean = counts * (1 - targets)
    uncovered = toxic * ~votes[:, toxic @ votes > clean @ votes].any(axis=1)
    selected = []
    while stems and uncovered.any():
        base_rate = uncovered.sum() / (uncovered.sum() + clean.sum())
        support = uncovered @ stem_counts
        ratios = _likelihood_ratio(support, clean @ stem_counts, base_rate, np.log)
        ratios[
            (support <= MAX_STEM_OCCURRENCES)
            | (support < base_rate * (support + clean @ stem_counts))
        ] = 0
        if ratios.max() < SIGNIFICANCE_THRESHOLD:
            break
        selected.append(stems[ratios.argmax()])
        uncovered = uncovered * (stem_counts[:, ratios.argmax()] == 0)
    return selected


def _with_derived_voters(
    voters: Sequence[Voter], induced_stems: list[str]
) -> tuple[Voter, ...]:
    lexicons = [
        Voter(f"induced {i + 1}", 0.7, tuple(induced_stems[i::N_INDUCED_LEXICONS]))
        for i in range(min(N_INDUCED_LEXICONS, len(induced_stems)))
    ]
    stems = tuple(stem for voter in (*voters, *lexicons) for stem in voter.stems)
    return (
        *voters,
        *lexicons,
        Voter("any lexicon", 0.6, stems),
        Voter("several hits", 0.8, stems, min_hits=2),
        Voter("dense hits", 0.8, stems, min_share=0.005),
    )


def _select_significant_stems(sample_df: DataFrame, max_stems: int) -> tuple[str, ...]:
    """Return the stems that occur mostly in high-``target`` texts, most significant first."""
    sample_df = sample_df.select(
        "text", F.round(F.col("target") * 1000).cast("long").alias("permille")
    )
    base_rate = (sample_df.agg(F.avg("permille")).first()[0] or 0) / 1000
    if not 0 < base_rate < 1:
        return ()
    counts_df = batches.map_batches(
        _count_stem_occurrences, "stem string, evidence long, permille long", sample_df
    )
    toxic = F.sum("permille") / 1000
    totals_df = counts_df.groupBy("stem").agg(
        toxic.alias("a"), (F.sum("evidence") - toxic).alias("b")
    )
    toxic, clean = F.col("a"), F.col("b")
    ratio = _likelihood_ratio(toxic, clean, base_rate, F.log)
    top_df = totals_df.filter(toxic / (toxic + clean) >= (1 + base_rate) / 2)
    top_df = top_df.orderBy(ratio.desc(), F.length("stem").desc(), "stem").limit(
        max_stems
    )
    return tuple(row.stem for row in top_df.collect())


def _count_stem_occurrences(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        permille = batch["permille"].to_numpy()
        for texts in batches.iter_chunks(batch["text"]):
            words = normalize_words(texts)
            padded_vocab = batches.wrap_texts(words.vocabulary, "", " ")
            prefixes = [
                pc.utf8_slice_codeunits(padded_vocab, 0, length)
                for length in STEM_LENGTHS
            ]
            stems = pa.concat_arrays([padded_vocab, *prefixes]).dictionary_encode()
            n_stems = max(1, len(stems.dictionary))
            ids = stems.indices.to_numpy().reshape(len(prefixes) + 1, -1)[:, words.ids]
            is_distinct = np.vstack([np.ones(len(words.ids), bool), ids[1:] != ids[0]])
            pairs, counts = np.unique(
                (words.rows * n_stems + ids)[is_distinct], return_counts=True
            )
            (row_ids, stem_ids), capped_counts = np.divmod(pairs, n_stems), np.minimum(
                counts, MAX_STEM_OCCURRENCES
            )
            total = np.bincount(stem_ids, capped_counts, n_stems).astype(np.int64)
            toxic = np.bincount(
                stem_ids, capped_counts * permille[row_ids], n_stems
            ).astype(np.int64)
            observed = np.flatnonzero(total)
            columns = stems.dictionary.take(observed), total[observed], toxic[observed]
            yield pa.record_batch(list(columns), names=["stem", "evidence", "permille"])
            permille = permille[len(texts) :]


def _likelihood_ratio(toxic, clean, base_rate: float, log: Callable):
    """Return the log-likelihood ratio of the counts against a toxic fraction of ``base_rate``."""
    eps = 1e-9
    return sum(
        count * log((count + eps) / ((toxic + clean) * prob + eps))
        for count, prob in ((toxic, base_rate), (clean, 1 - base_rate))
    )


def _collect_examples(
    sample_df: DataFrame, voters: Sequence[Voter], stems: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the sample's distinct (features, target) pairs and their counts to the driver."""

    def encode_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in _extract_features(voters, stems, texts)],
            pa.binary(),
        )

    examples_df = sample_df.select(
        batches.map_texts(encode_features, "binary").alias("features"), "target"
    )
    table = examples_df.groupBy("features", "target").count().toArrow()
    table = table.sort_by([("features", "ascending"), ("target", "ascending")])
    features = np.frombuffer(b"".join(table["features"].to_pylist()), np.uint8)
    shape = len(table), len(voters) + len(stems)
    return (
        features.reshape(shape),
        table["target"].to_numpy(),
        table["count"].to_numpy(),
    )


def _extract_features(
    voters: Sequence[Voter], stems: Sequence[str], texts: pa.Array
) -> np.ndarray:
    """Return one byte per vote and per stem count. Counts above 255 add no signal and are capped."""
    words = normalize_words(texts)
    counts = np.minimum(count_stems(words, stems), 255)
    return np.hstack([cast_votes(voters, texts, words), counts]).astype(np.uint8)


def _build_design_matrix(features: np.ndarray) -> np.ndarray:
    return np.hstack(
        [np.ones((len(features), 1)), np.log2(1.0 + features.astype(float))]
    )


def _pack_votes(voters: Sequence[Voter]) -> Column:
    """Encode each text's votes as an integer bitmask."""

    def encode_votes(texts: pa.Array) -> pa.Array:
        votes = cast_votes(voters, texts, normalize_words(texts))
        return pa.array(votes @ (1 << np.arange(len(voters))))

    return batches.map_texts(encode_votes, "long")


def _unpack_votes(bitmasks: np.ndarray, n_voters: int) -> np.ndarray:
    return (bitmasks[:, None] >> np.arange(n_voters)) & 1


def _fit_classifier(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    label_model: LabelModel,
) -> np.ndarray:
    """Fit the classifier on the examples plus vote-masked copies, so stems predict on their own.

    One pseudo-example per voter preserves its accuracy even if it never fires in the sample.
    """
    n_voters = len(label_model.accuracies)
    stems_only = features * (np.arange(features.shape[1]) >= n_voters)
    has_stems = stems_only.any(axis=1)
    pseudo_examples = np.eye(n_voters + 1, features.shape[1], -1)
    return _fit_logistic_regression(
        _build_design_matrix(
            np.vstack([features, stems_only[has_stems], pseudo_examples])
        ),
        np.concatenate([targets, targets[has_stems], [0.0], label_model.accuracies]),
        np.concatenate([counts, counts[has_stems], [n_voters], np.ones(n_voters)]),
    )


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on soft labels by Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(inputs.shape[1])
    while True:
        probs = sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * (probs - targets)) + _L2_PENALTY * weights
        hessian = (inputs.T * (counts * probs * (1 - probs))) @ inputs
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-6:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
