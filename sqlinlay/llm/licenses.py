"""License detection using a positional inverted index of each template's rarest words.

A first pass computes the document frequency of every template word. Each template is then indexed
by its words with the highest inverse document frequency (IDF), along with their positions. Only
those words are looked up, so a template adds no cost for texts that lack its rarest word. When
enough of a template's postings agree on a start position, its key phrases are verified word by word
and the rest of its text is scored.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlinlay.llm import batches
from sqlinlay.llm.corpus import unique_column_name, sanitize_text
from sqlinlay.llm.license_templates import TEMPLATES, LicenseTemplate

N_RARE_WORDS = 6

# Maximum distance, in words, from a word's expected position. Does not apply within a key phrase.
POSITION_TOLERANCE = 5

_SCAN_TYPE = (
    "struct<n_words: long, "
    "licenses: array<struct<label: string, template: int, word: long, score: double>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_score: float = 0.7,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of ``(label, template, word, score)``, to ``docs``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. The array has
    one entry per match: ``template`` is the template's index, ``word`` is the zero-based position
    of its first key phrase, and ``score`` is the IDF-weighted fraction of its words that matched.
    Entries are ordered by position.

    Returns one row per input row, including duplicates. Null or empty texts have no words and no
    licenses. Existing ``n_words`` and ``licenses`` columns are overwritten and all others are
    preserved. For a very long text, task memory stays below ten times the text's size in bytes.
    """
    index = _build_index(docs, templates)
    temp_column = unique_column_name(docs, "_scan")
    scan_result = batches.map_texts(
        lambda texts: _scan(index, texts, min_score), _SCAN_TYPE
    )
    fields = {field: F.col(temp_column)[field] for field in ("n_words", "licenses")}
    return (
        docs.withColumn(temp_column, scan_result).withColumns(fields).drop(temp_column)
    )


class _EncodedTemplate(NamedTuple):
    """A template as word IDs and IDF weights. ``rare`` and ``key_phrases`` index into ``words``."""

    words: np.ndarray
    weights: np.ndarray
    rare: np.ndarray  # starts with the anchor: the rarest word of the first key phrase
    key_phrases: list[np.ndarray]


class _Postings(NamedTuple):
    """Inverted index from anchor word to templates, with their rare words and positions."""

    offsets: np.ndarray
    templates: np.ndarray
    words: (
        np.ndarray
    )  # padded with negative values for templates with fewer than N_RARE_WORDS
    places: np.ndarray


class _TemplateIndex(NamedTuple):
    vocabulary: pa.Array
    labels: pa.Array
    entries: list[_EncodedTemplate]
    postings: _Postings
    longest: int


class _WordOccurrences:
    """Occurrences of vocabulary words in a chunk, as sorted ``word * span + position`` keys."""

    def __init__(self, words: np.ndarray, positions: np.ndarray, span: int):
        self.span = span
        self.keys = np.sort(words.astype(np.int64) * span + positions)

    def near(
        self, word: np.ndarray, positions: np.ndarray, tolerance: int
    ) -> np.ndarray:
        query_keys = word * self.span + positions
        upper_bounds = np.searchsorted(self.keys, query_keys + tolerance, side="right")
        return upper_bounds > np.searchsorted(self.keys, query_keys - tolerance)


def _build_index(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> _TemplateIndex:
    template_tokens = [_tokenize(template.text) for template in templates]
    vocabulary = pa.array(
        sorted({word for tokens in template_tokens for word in tokens}), pa.string()
    )
    idf = _compute_idf(docs, vocabulary)
    entries = []
    for template, tokens in zip(templates, template_tokens):
        word_ids = batches.lookup_indices(
            pa.array(tokens, pa.string()), vocabulary
        ).astype(np.int64)
        phrases = [
            _locate_key_phrase(phrase, tokens)
            for phrase in template.key_phrases or [template.text]
        ]
        by_rarity = np.argsort(-idf[word_ids], kind="stable")
        anchor = by_rarity[np.isin(by_rarity, phrases[0])][0]
        rare_positions = np.append(anchor, by_rarity[by_rarity != anchor])[
            :N_RARE_WORDS
        ]
        entries.append(
            _EncodedTemplate(word_ids, idf[word_ids], rare_positions, phrases)
        )
    labels = pa.array([template.label for template in templates], pa.string())
    postings = _build_postings(entries, len(vocabulary))
    return _TemplateIndex(
        vocabulary, labels, entries, postings, max(map(len, template_tokens), default=0)
    )


def _build_postings(entries: list[_EncodedTemplate], n_words: int) -> _Postings:
    word_ids, positions = np.full((2, len(entries), N_RARE_WORDS), -2)
    for template_id, entry in enumerate(entries):
        word_ids[template_id, : len(entry.rare)] = entry.words[entry.rare]
        positions[template_id, : len(entry.rare)] = entry.rare
    offsets = batches.counts_to_offsets(np.bincount(word_ids[:, 0], minlength=n_words))
    return _Postings(
        offsets, np.argsort(word_ids[:, 0], kind="stable"), word_ids, positions
    )


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each word's IDF over the corpus. An extra final word ID holds the document count."""
    vocab_size = len(vocabulary)

    def count_doc_frequencies(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for texts in (
            chunk
            for batch in record_batches
            for chunk in batches.iter_chunks(batch["text"])
        ):
            words, positions, word_ids = _find_vocabulary_words(texts, vocabulary)
            doc_word_pairs = batches.distinct(
                words.rows[positions] * vocab_size + word_ids
            )
            counts += np.append(
                np.bincount(doc_word_pairs % max(vocab_size, 1), minlength=vocab_size),
                len(texts),
            )
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "n": counts})

    partial_counts = batches.map_batches(
        count_doc_frequencies,
        "word long, n long",
        docs.select(sanitize_text().alias("text")),
    )
    totals = partial_counts.groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size + 1)
    counts[totals["word"].to_numpy()] = totals["n"].to_numpy()
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


def _scan(index: _TemplateIndex, texts: pa.Array, min_score: float) -> pa.Array:
    words, word_positions, word_ids = _find_vocabulary_words(texts, index.vocabulary)
    # Pad the positions between texts so that a match cannot span two documents.
    padding = index.longest + 2 * POSITION_TOLERANCE
    text_offsets = batches.counts_to_offsets(words.counts()) + padding * np.arange(
        1, len(texts) + 2
    )
    occurrences = _WordOccurrences(
        word_ids,
        word_positions + padding * (words.rows[word_positions] + 1),
        int(text_offsets[-1]),
    )
    results = [(np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0))]
    candidates, starts = _find_candidate_templates(index.postings, occurrences)
    for template_id in batches.distinct(candidates):
        template_starts = starts[candidates == template_id]
        positions, scores = _verified(
            index.entries[template_id], occurrences, template_starts, min_score
        )
        results.append((np.full(len(scores), template_id, np.int32), positions, scores))
    template_ids, positions, scores = (
        np.concatenate(column) for column in zip(*results)
    )
    order = np.argsort(positions, kind="stable")
    rows = np.searchsorted(text_offsets, positions[order], side="right") - 1
    matches = batches.make_struct_array(
        label=index.labels.take(template_ids[order]),
        template=template_ids[order],
        word=positions[order] - text_offsets[rows],
        score=scores[order],
    )
    licenses = batches.group_values_by_row(matches, rows, len(texts))
    return batches.make_struct_array(n_words=words.counts(), licenses=licenses)


def _find_candidate_templates(
    postings: _Postings, occurrences: _WordOccurrences
) -> tuple[np.ndarray, np.ndarray]:
    """Return template IDs and start positions where at least half of the rare words align."""
    word_ids, positions = np.divmod(occurrences.keys, occurrences.span)
    counts = postings.offsets[word_ids + 1] - postings.offsets[word_ids]
    template_ids = postings.templates[
        batches.concat_ranges(postings.offsets[word_ids], counts)
    ]
    starts = np.repeat(positions, counts) - postings.places[template_ids, 0]
    rare_words = postings.words[template_ids]
    expected_positions = starts[:, None] + postings.places[template_ids]
    is_candidate = 2 * occurrences.near(
        rare_words, expected_positions, POSITION_TOLERANCE
    ).sum(axis=1) >= (rare_words >= 0).sum(axis=1)
    return template_ids[is_candidate], starts[is_candidate]


def _verified(
    entry: _EncodedTemplate,
    occurrences: _WordOccurrences,
    starts: np.ndarray,
    min_score: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Verify candidate starts and return each match's first key phrase position and score."""

    def has_word(
        position: int, starts: np.ndarray, tolerance: int = POSITION_TOLERANCE
    ) -> np.ndarray:
        return occurrences.near(entry.words[position], starts + position, tolerance)

    def has_phrase(phrase: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.all([has_word(position, starts, 0) for position in phrase], axis=0)

    first_phrase, *other_phrases = entry.key_phrases
    starts = starts[has_phrase(first_phrase, starts)]
    for phrase in other_phrases if len(starts) else []:
        matches_by_shift = [
            has_phrase(phrase, starts + shift)
            for shift in range(-POSITION_TOLERANCE, POSITION_TOLERANCE + 1)
        ]
        starts = starts[np.any(matches_by_shift, axis=0)]
    unmatched_weight = sum(
        weight * ~has_word(position, starts)
        for position, weight in enumerate(entry.weights)
    )
    scores = 1 - unmatched_weight / entry.weights.sum()
    return starts[scores >= min_score] + first_phrase[0], scores[scores >= min_score]


def _find_vocabulary_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[batches.TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the tokenized texts, and the positions and IDs of their in-vocabulary words."""
    words = batches.split_words(texts, batches.LOWER_ALPHANUMERIC)
    word_ids = batches.lookup_indices(words.vocabulary, vocabulary)[words.ids]
    positions = np.flatnonzero(word_ids >= 0)
    return words, positions, word_ids[positions]


def _tokenize(text: str) -> list[str]:
    return [
        word.decode()
        for word in text.encode().translate(batches.LOWER_ALPHANUMERIC).split()
    ]


def _locate_key_phrase(phrase: str, template_tokens: list[str]) -> np.ndarray:
    phrase_tokens = _tokenize(phrase)
    for start in range(len(template_tokens)):
        if (
            phrase_tokens
            and template_tokens[start : start + len(phrase_tokens)] == phrase_tokens
        ):
            return np.arange(start, start + len(phrase_tokens))
    raise ValueError(f"the key phrase {phrase!r} is not part of its template")
