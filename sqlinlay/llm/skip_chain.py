"""Skip-chain conditional random field (CRF) for entity tagging (Sutton and McCallum, 2004).

Adjacent tokens are connected by chain edges. Each later mention of a token is connected to its
first mention by a skip edge, regardless of distance or case, so evidence propagates to all mentions
with one edge per mention. Capitalised words with similar spellings are also connected. The
resulting graph has cycles, so inference uses loopy belief propagation.

Most words are lowercase, so they are pre-filtered. A lowercase word becomes a graph node only if it
follows ``:``, ``=`` or a cue phrase that often preceded an entity in training, or if another
mention in the same text is a node. Other lowercase words are never tagged as entities and only
contribute to their neighbours' features.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sqlinlay.llm import batches

LABELS = ("outside", "identifier", "name", "secret")

# A fixed iteration count keeps each text's result independent of the other texts in its batch.
BP_ITERATIONS = 6
FEATURE_BITS = 19
MIN_SKIP_CHARS = 2
WEAK_MENTION_WEIGHT = 0.1

# Ignore features that occur in fewer training texts, so the model does not memorise rare words.
MIN_DOC_FREQ = 4

# A unigram or bigram is a cue if at least this fraction of its training occurrences precede an
# entity. Up to CUE_WINDOW words after a cue become graph nodes.
MIN_CUE_PRECISION = 0.25
CUE_WINDOW = 3

# Words longer than this are near matches if they share a prefix of this length and the last letter.
STEM_CHARS = 4

_LOWER, _TITLE, _UPPER, _DIGITS, _ALPHANUMERIC, _OTHER = range(6)
_SPACED, _JOINED, _APART, _SAME, _SIMILAR, _NEAR = range(6)

# Padding tokens provide a full context window at the start and end of each text.
_BEFORE, _AFTER = "qzx qzx qzx\n", "\nqzx "

# The ``(label, start, end)`` spans of each text, with offsets in code points.
Spans = Sequence[Sequence[tuple[str, int, int]]]


class Lexicon(NamedTuple):
    """Hashes of the cue phrases that precede entities and of common lowercase words."""

    cues: np.ndarray
    common_words: np.ndarray


class Tagger(NamedTuple):
    lexicon: Lexicon
    token_weights: np.ndarray  # indexed by (feature, label)
    edge_weights: (
        np.ndarray
    )  # indexed by edge kind; applied when the endpoint labels differ

    def tag(
        self, texts: pa.Array, known_spans: Spans
    ) -> list[list[tuple[str, int, int]]]:
        """Return each text's entity spans. ``known_spans`` are used as evidence but excluded."""
        graph = _build_graph(texts, known_spans, self.lexicon)
        beliefs, _ = _propagate_beliefs(_compute_potentials(self, graph), graph.edges)
        labels = beliefs.argmax(axis=0) * ~graph.is_known
        left, right = graph.edges[:, graph.edge_kinds < _APART]
        continues_span = np.zeros(len(labels) + 1, bool)
        continues_span[right] = labels[left] == labels[right]
        start_idx = np.flatnonzero((labels > 0) & ~continues_span[:-1])
        end_idx = np.flatnonzero((labels > 0) & ~continues_span[1:])
        rows = np.searchsorted(graph.origins, graph.starts[start_idx], side="right") - 1
        bounds = (
            np.stack([graph.starts[start_idx], graph.ends[end_idx]])
            - graph.origins[rows]
        )
        entities = [[] for _ in range(len(texts))]
        for row, label, start, end in zip(rows, labels[start_idx], *bounds.tolist()):
            entities[row].append((LABELS[label], start, end))
        return entities


def fit_tagger(
    texts: Sequence[str],
    known_spans: Spans,
    entities: Spans,
    *,
    epochs: int = 6,
    batch_size: int = 100,
    learning_rate: float = 0.5,
) -> Tagger:
    """Maximise the likelihood of ``entities`` with AdaGrad, approximating marginals by beliefs."""
    n_labels = len(LABELS)
    tagger = Tagger(
        _fit_lexicon(pa.array(texts, pa.string()), entities),
        np.zeros((1 << FEATURE_BITS, n_labels), np.float32),
        np.zeros(_NEAR + 1, np.float32),
    )
    token_grad_sq, edge_grad_sq = (np.ones_like(weights) for weights in tagger[1:])
    train_batches = []
    doc_freq = np.zeros(1 << FEATURE_BITS, np.int64)
    for batch_start in range(0, len(texts), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        graph = _build_graph(
            pa.array(texts[batch], pa.string()), known_spans[batch], tagger.lexicon
        )
        labels = _get_token_labels(
            graph.origins, graph.starts, graph.ends, entities[batch]
        )
        feature_ids = np.unique(graph.features.ravel(), return_inverse=True)
        train_batches.append((graph, np.eye(n_labels)[:, labels], *feature_ids))
        rows = np.searchsorted(graph.origins, graph.starts, side="right") - 1
        feature_doc_pairs = batches.distinct(
            (graph.features * batch_size + rows).ravel()
        )
        np.add.at(doc_freq, feature_doc_pairs // batch_size, 1)
    for graph, targets, feature_ids, inverse in train_batches * epochs:
        potentials = _compute_potentials(tagger, graph)
        beliefs, cavities = _propagate_beliefs(potentials, graph.edges)
        errors = (targets - _softmax(beliefs)) * potentials.token_factors
        errors[LABELS.index("outside")] = 0
        errors = np.tile(errors, len(graph.features))
        gradient = np.stack(
            [np.bincount(inverse, err, len(feature_ids)) for err in errors], axis=1
        )
        gradient[doc_freq[feature_ids] < MIN_DOC_FREQ] = 0
        token_grad_sq[feature_ids] += gradient**2
        tagger.token_weights[feature_ids] += (
            learning_rate * gradient / np.sqrt(token_grad_sq[feature_ids])
        )
        gradient = _edge_gradient(graph, potentials, targets, cavities)
        edge_grad_sq += gradient**2
        tagger.edge_weights[:] += learning_rate * gradient / np.sqrt(edge_grad_sq)
    return tagger


def _fit_lexicon(texts: pa.Array, entities: Spans) -> Lexicon:
    text_offsets, _, ids, _, shapes, form_hashes, offsets = _tokenize(texts)
    tokens, starts = ids[2::2], offsets[2:-1:2]
    in_entity = _get_token_labels(text_offsets, starts, offsets[3::2], entities) > 0
    ngrams = _hash_preceding_ngrams(form_hashes[tokens])
    cues, n_entities = np.unique(
        ngrams[:, in_entity & ~np.roll(in_entity, 1)], return_counts=True
    )
    _, n_occurrences = np.unique(ngrams[np.isin(ngrams, cues)], return_counts=True)

    is_lower_non_entity = ~in_entity & (shapes[tokens] == _LOWER)
    mention_keys = batches.combine_hashes(
        form_hashes[tokens], np.searchsorted(text_offsets, starts, side="right")
    )
    _, first_idx = np.unique(mention_keys[is_lower_non_entity], return_index=True)
    words, doc_freq = np.unique(
        form_hashes[tokens[is_lower_non_entity][first_idx]], return_counts=True
    )
    is_cue = n_entities >= np.maximum(MIN_DOC_FREQ, MIN_CUE_PRECISION * n_occurrences)
    return Lexicon(cues[is_cue], words[doc_freq >= MIN_DOC_FREQ])


def _hash_preceding_ngrams(token_hashes: np.ndarray) -> np.ndarray:
    """Return the hashes of the unigram and bigram that precede each token."""
    previous = np.roll(token_hashes, 1)
    return np.stack(
        [previous, batches.combine_hashes(np.roll(token_hashes, 2), previous)]
    )


def _is_in(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return (
        batches.lookup_indices(pa.array(hashes.ravel()), pa.array(value_set)) >= 0
    ).reshape(hashes.shape)


class _Graph(NamedTuple):
    """Graph of candidate entity tokens. Offsets are relative to the concatenated texts."""

    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_known: np.ndarray
    firsts: np.ndarray  # index of each token's first mention in its text
    features: np.ndarray  # indexed by (template, token)
    edges: np.ndarray  # row 0 holds each edge's earlier token, row 1 its later token
    edge_kinds: np.ndarray


class _Potentials(NamedTuple):
    """Unary log potentials by (label, token), and each edge's potential for differing labels.

    The ``*_factors`` fields hold the scale factors applied to the corresponding weights.
    """

    tokens: np.ndarray
    token_factors: np.ndarray
    edges: np.ndarray
    edge_factors: np.ndarray


def _compute_potentials(tagger: Tagger, graph: _Graph) -> _Potentials:
    """Compute token and edge potentials, down-weighting weak mentions.

    Most mentions of an entity have no local evidence and must not outweigh one that does. For each
    label, a token's highest-scoring mention therefore gets full weight and the others share a small
    weight. Chain edges between weak mentions are also down-weighted.
    """
    scores = sum(
        tagger.token_weights.take(feature_ids, axis=0) for feature_ids in graph.features
    ).T
    mention_weights = 1 / np.bincount(graph.firsts)[graph.firsts].astype(np.float32)
    factors = np.tile(WEAK_MENTION_WEIGHT * mention_weights, (len(LABELS), 1))
    for label_scores, label_factors in zip(scores[1:], factors[1:]):
        max_scores = label_scores.copy()
        np.maximum.at(max_scores, graph.firsts, label_scores)
        top_idx = np.flatnonzero(label_scores == max_scores[graph.firsts])
        label_factors[top_idx] = (
            1 / np.bincount(graph.firsts[top_idx])[graph.firsts[top_idx]]
        )
    has_full_weight = (scores > 0).any(axis=0)[graph.edges].any(axis=0) | (
        graph.edge_kinds >= _SAME
    )
    edge_factors = np.where(
        has_full_weight, 1, mention_weights[graph.edges].min(axis=0)
    )
    edge_scores = tagger.edge_weights[graph.edge_kinds] * edge_factors
    return _Potentials(scores * factors, factors, np.exp(edge_scores), edge_factors)


def _propagate_beliefs(
    potentials: _Potentials, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run sum-product and return token log beliefs and each edge endpoint's cavity distribution."""
    senders = edges.ravel()
    receivers = edges[::-1].ravel()
    unary = potentials.tokens
    mismatch_potentials = np.tile(potentials.edges, 2)
    beliefs, messages = unary, np.zeros((len(LABELS), len(senders)), np.float32)
    for _ in range(BP_ITERATIONS):
        reverse_messages = np.roll(messages, edges.shape[1], axis=1)
        cavities = _softmax(beliefs.take(senders, axis=1) - reverse_messages)
        messages = np.log(cavities + mismatch_potentials * (1 - cavities))
        messages -= messages[0]
        incoming = [
            np.bincount(receivers, message, unary.shape[1]) for message in messages
        ]
        beliefs = unary + np.array(incoming, np.float32)
    return beliefs, cavities


def _edge_gradient(
    graph: _Graph, potentials: _Potentials, targets: np.ndarray, cavities: np.ndarray
) -> np.ndarray:
    p_same_label = np.multiply(*np.hsplit(cavities, 2)).sum(axis=0)
    expected = p_same_label / (
        p_same_label + potentials.edges * np.maximum(1 - p_same_label, 0)
    )
    observed = (targets[:, graph.edges[0]] * targets[:, graph.edges[1]]).sum(axis=0)
    errors = (expected - observed) * potentials.edge_factors
    return np.bincount(graph.edge_kinds, errors, _NEAR + 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exps = np.exp(np.maximum(logits - logits.max(axis=0), -50))
    return exps / exps.sum(axis=0)


class _Tokens(NamedTuple):
    """Alternating tokens and gaps, dictionary-encoded as ``ids`` into the distinct ``forms``."""

    origins: np.ndarray
    forms: pa.Array
    ids: np.ndarray
    lengths: np.ndarray  # indexed by form, as are shapes and keys
    shapes: np.ndarray
    keys: np.ndarray
    positions: np.ndarray


def _tokenize(texts: pa.Array) -> _Tokens:
    padded = batches.wrap_texts(texts, _BEFORE, _AFTER)
    text_offsets = batches.counts_to_offsets(pc.utf8_length(padded).to_numpy())[
        :-1
    ] + len(_BEFORE)
    encoded = _split_tokens_and_gaps(padded).dictionary_encode()
    forms = encoded.dictionary
    ids = encoded.indices.to_numpy()
    lengths = pc.utf8_length(forms).to_numpy()
    form_hashes = batches.hash_strings(pc.utf8_lower(forms))
    offsets = batches.counts_to_offsets(lengths[ids])
    return _Tokens(
        text_offsets,
        forms,
        ids,
        lengths,
        _classify_word_shapes(forms),
        form_hashes,
        offsets,
    )


def _build_graph(texts: pa.Array, known_spans: Spans, lexicon: Lexicon) -> _Graph:
    text_offsets, forms, ids, lengths, shapes, form_hashes, offsets = _tokenize(texts)
    is_common = _is_in(form_hashes, lexicon.common_words) & (shapes == _LOWER)
    gaps = np.flatnonzero(np.bincount(ids[1::2]))
    is_assignment = np.zeros(len(forms), bool)
    gap_kinds = np.full(len(forms), _APART)
    is_assignment[gaps] = _matches_regex(forms.take(gaps), r"""[:=] *["']?$""")
    gap_kinds[gaps[_matches_regex(forms.take(gaps), r"^ $")]] = _SPACED
    gap_kinds[gaps[_matches_regex(forms.take(gaps), r"^(?:[-./'’+]|\) )$")]] = _JOINED
    tokens, token_starts = ids[2::2], offsets[2:-1:2]
    is_candidate = (shapes[tokens] != _LOWER) | is_assignment[ids[1:-1:2]]
    follows_cue = _is_in(_hash_preceding_ngrams(form_hashes[tokens]), lexicon.cues).any(
        axis=0
    )
    for _ in range(CUE_WINDOW):
        is_candidate |= follows_cue
        follows_cue = np.roll(follows_cue, 1) & (gap_kinds[ids[1:-1:2]] != _APART)
    # Texts get odd segment IDs and padding gets even ones, so padding never counts as a mention.
    text_bounds = np.stack(
        [text_offsets, text_offsets + pc.utf8_length(texts).to_numpy()], axis=1
    ).ravel()
    segment_ids = np.searchsorted(text_bounds, token_starts, side="right")
    mention_keys = batches.combine_hashes(form_hashes[tokens], segment_ids)
    is_candidate &= segment_ids % 2 == 1
    is_repeat = _is_in(mention_keys, mention_keys[is_candidate])
    # Never link a common lowercase word, even if an entity in the same text has the same spelling.
    is_linkable = (lengths >= MIN_SKIP_CHARS) & ~is_common
    nodes = 2 + 2 * np.flatnonzero(is_candidate | (is_repeat & is_linkable[tokens]))
    # Drop the interior of runs of a repeated non-numeric token: it holds no entities, and its
    # short cycles would amplify messages.
    nodes = nodes[
        (ids[nodes] != ids[nodes - 2])
        | (ids[nodes] != ids[nodes + 2])
        | (shapes[ids[nodes]] == _DIGITS)
    ]
    identifiers = [
        [("identifier", start, end) for _, start, end in spans] for spans in known_spans
    ]
    is_known = (
        _get_token_labels(text_offsets, offsets[nodes], offsets[nodes + 1], identifiers)
        > 0
    )
    # An ordinary word inside a known span, such as an address, is masked with that span and is not
    # evidence about its other occurrences.
    keep_mask = is_candidate[nodes // 2 - 1] | ~is_known
    nodes, is_known = nodes[keep_mask], is_known[keep_mask]
    starts, ends = offsets[nodes], offsets[nodes + 1]

    # Even distances refer to tokens and odd distances to the gaps between them.
    hash_at = {
        distance: form_hashes[ids[nodes + distance]]
        for distance in (-6, -4, -2, -1, 0, 1, 2)
    }
    shape_at = {distance: shapes[ids[nodes + distance]] for distance in (-2, 0, 2)}
    length_bucket = np.digitize(lengths[ids[nodes]], (2, 3, 5, 8, 12, 20))
    templates = [
        (is_known,),
        (hash_at[0], shape_at[0] == _LOWER),
        (shape_at[0], length_bucket),
        (shape_at[0], is_common[ids[nodes]]),
        (shape_at[0], hash_at[-1]),
        (shape_at[0], hash_at[1]),
        (shape_at[0], shape_at[-2], shape_at[2]),
        (shape_at[0], hash_at[-2]),
        (shape_at[0], hash_at[-4], hash_at[-2]),
        (shape_at[0], shape_at[-2], hash_at[-1], hash_at[-4]),
        (shape_at[0], shape_at[-2], hash_at[-1], hash_at[-4], hash_at[-6]),
        (shape_at[0], hash_at[1], hash_at[2]),
        (hash_at[-2], hash_at[-1]),
        (hash_at[0] == hash_at[-2], hash_at[0] == hash_at[2]),
    ]
    features = np.empty((len(templates), len(nodes)), np.int64)
    for template_idx, components in enumerate(templates):
        hashes = np.full(len(nodes), template_idx + 1, np.uint64)
        for component in components:
            hashes = batches.combine_hashes(hashes, component)
        features[template_idx] = hashes >> np.uint64(64 - FEATURE_BITS)
    # Known spans need no other evidence. Using only the is_known feature keeps them from training
    # weights that would also apply to similar-looking tokens.
    features[:, is_known] = features[0, is_known]

    # An entity never spans a space between a lowercase word and a token of another shape.
    chain_kinds = gap_kinds[ids[nodes[:-1] + 1]]
    is_lower = shape_at[0] == _LOWER
    chain_idx = np.flatnonzero(
        (np.diff(nodes) == 2) & ~(np.diff(is_lower) & (chain_kinds != _JOINED))
    )
    rows = np.searchsorted(text_offsets, starts, side="right")
    skip_edges = _build_skip_edges(rows, hash_at[0], is_linkable[ids[nodes]])
    skip_kinds = np.where(np.equal(*ids[nodes[skip_edges]]), _SAME, _SIMILAR)
    first_mentions = np.arange(len(nodes))
    first_mentions[skip_edges[1]] = skip_edges[0]
    is_first_title_case = (first_mentions == np.arange(len(nodes))) & (
        shape_at[0] == _TITLE
    )
    name_idx = np.flatnonzero(is_first_title_case & (lengths[ids[nodes]] > STEM_CHARS))
    fuzzy_keys = pc.utf8_replace_slice(
        forms.take(ids[nodes[name_idx]]), STEM_CHARS, -1, ""
    )
    fuzzy_keys = fuzzy_keys.dictionary_encode().indices.to_numpy()
    near_edges = name_idx[
        _build_skip_edges(rows[name_idx], fuzzy_keys, np.ones(len(name_idx), bool))
    ]
    first_mentions[near_edges[1]] = near_edges[0]
    edges = np.hstack([np.stack([chain_idx, chain_idx + 1]), skip_edges, near_edges])
    edge_kinds = np.hstack(
        [chain_kinds[chain_idx], skip_kinds, np.full(len(near_edges.T), _NEAR)]
    )
    return _Graph(
        text_offsets,
        starts,
        ends,
        is_known,
        first_mentions[first_mentions],
        features,
        edges,
        edge_kinds,
    )


def _build_skip_edges(
    rows: np.ndarray, keys: np.ndarray, is_linkable: np.ndarray
) -> np.ndarray:
    tokens = np.flatnonzero(is_linkable)
    mention_keys = batches.combine_hashes(keys[tokens], rows[tokens])
    _, first_idx, group_ids = np.unique(
        mention_keys, return_index=True, return_inverse=True
    )
    edges = np.stack([tokens[first_idx[group_ids]], tokens])
    return edges[:, edges[0] != edges[1]]


def _split_tokens_and_gaps(texts: pa.Array) -> pa.Array:
    """Split texts into an alternating sequence of tokens and the gaps between them."""
    data, _ = batches.pack_texts(texts)
    raw_bytes = np.frombuffer(data, np.uint8)
    is_token = np.frombuffer(
        data.translate(batches.LOWER_ALPHANUMERIC), np.uint8
    ) != ord(" ")
    is_token |= raw_bytes == ord("_")
    # UTF-8 lead bytes of the punctuation and symbols in U+0080 to U+00BF and U+2000 to U+2FFF.
    for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
        is_token[
            np.flatnonzero(raw_bytes == lead_byte)[:, None] + np.arange(n_bytes)
        ] = False
    split_offsets = np.append(
        np.flatnonzero(batches.mark_run_starts(is_token)), len(data)
    )
    return batches.unpack_texts(data, split_offsets)


def _classify_word_shapes(forms: pa.Array) -> np.ndarray:
    predicates = (
        pc.utf8_is_digit,
        pc.utf8_is_lower,
        pc.utf8_is_title,
        pc.utf8_is_upper,
    )
    is_digit, *case_masks = (
        predicate(forms).to_numpy(zero_copy_only=False) for predicate in predicates
    )
    shapes = (_DIGITS, _ALPHANUMERIC, _LOWER, _TITLE, _UPPER)
    return np.select(
        [is_digit, _matches_regex(forms, "[0-9]"), *case_masks], shapes, _OTHER
    ).astype(np.uint8)


def _matches_regex(forms: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(forms, pattern).to_numpy(zero_copy_only=False)


def _get_token_labels(
    text_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, spans: Spans
) -> np.ndarray:
    """Return the label index of the span that each token overlaps, or 0 if there is none."""
    labels = np.zeros(len(starts), np.int64)
    for offset, text_spans in zip(text_offsets, spans):
        for label, start, end in text_spans:
            first_token = np.searchsorted(ends, offset + start, side="right")
            labels[first_token : np.searchsorted(starts, offset + end)] = LABELS.index(
                label
            )
    return labels
