"""Lexicon and regex labeling functions (voters) that either flag a text as toxic or abstain."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sqlinlay.llm import batches


class Voter(NamedTuple):
    """A labeling function that fires on a regex match or on enough stem matches.

    ``pattern`` uses RE2 syntax and takes precedence over ``stems``. Stems are lowercase word
    prefixes; a trailing space makes one match a whole word. ``trust`` is the prior estimate of the
    voter's accuracy.
    """

    name: str
    trust: float
    stems: tuple[str, ...] = ()
    pattern: str | None = None
    min_hits: int = 1
    min_share: float = 0.0


def _make_lexicon_voter(name: str, trust: float, words: str) -> Voter:
    stems = (word[:-1] if word.endswith("*") else f"{word} " for word in words.split())
    return Voter(name, trust, tuple(stems))


# Common English abusive language. Lexicons for other languages are induced from labeled documents.
VOTERS = (
    _make_lexicon_voter(
        "insults",
        0.8,
        "cretin* dumb dumbass* idiot* imbecil* jerk loser* moron* stupid*",
    ),
    _make_lexicon_voter(
        "contempt",
        0.6,
        "clown clowns despicable disgusting pathetic repulsive worthless",
    ),
    _make_lexicon_voter(
        "dehumanising", 0.6, "degenerates filth scum* subhuman* trash vermin"
    ),
    _make_lexicon_voter(
        "profanity", 0.7, "asshole* bastard* bitch* bullshit* fuck* shit shitty"
    ),
    Voter(
        "name calling",
        0.9,
        pattern=r"(?i)\byou(?: are|'re)? (?:such )?an? (?:\w+ )?(?:fool|freak|idiot|loser|moron)\b",
    ),
    Voter(
        "hostile commands",
        0.8,
        pattern=r"(?i)\b(?:drop dead|go to hell|kill yourself|screw you|shut up)\b",
    ),
    Voter(
        "threats",
        0.9,
        pattern=r"(?i)\bi(?:'ll| will| am going to) (?:beat|destroy|hurt|kill) you\b",
    ),
    Voter(
        "masked profanity", 0.7, pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t\b|b[*#!1]tch)"
    ),
    Voter("shouting", 0.2, pattern=r"\b[A-Z]{3,} [A-Z]{3,}!!"),
)


def normalize_words(texts: pa.Array) -> batches.TokenizedTexts:
    """Tokenize texts into lowercase words, splitting on punctuation and symbols in any script."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    return batches.split_words(pc.utf8_lower(cleaned), batches.LOWER_ALPHANUMERIC)


def count_stems(words: batches.TokenizedTexts, stems: Sequence[str]) -> np.ndarray:
    """Count the words in each text that start with each stem. ``stems`` must be distinct."""
    stem_array = pa.array(stems, pa.string())
    padded_vocab = batches.wrap_texts(words.vocabulary, "", " ")
    lengths = sorted({len(stem) for stem in stems})
    counts = np.zeros((words.n_texts, len(stems)), np.int32)
    if not stems:
        return counts
    prefixes = (
        pc.utf8_slice_codeunits(strings, 0, lengths[0])
        for strings in (padded_vocab, stem_array)
    )
    is_candidate = batches.lookup_indices(*prefixes) >= 0
    positions = np.flatnonzero(is_candidate[words.ids])
    candidates = padded_vocab.filter(is_candidate)
    rows = words.rows[positions]
    ids = (np.cumsum(is_candidate) - 1)[words.ids[positions]]
    word_lengths = pc.utf8_length(candidates).to_numpy()[ids]
    for length in lengths:
        stem_ids = batches.lookup_indices(
            pc.utf8_slice_codeunits(candidates, 0, length), stem_array
        )[ids]
        is_hit = (stem_ids >= 0) & (word_lengths >= length)
        np.add.at(counts, (rows[is_hit], stem_ids[is_hit]), 1)
    return counts


def cast_votes(
    voters: Sequence[Voter], texts: pa.Array, words: batches.TokenizedTexts
) -> np.ndarray:
    """Return a boolean (text, voter) matrix that is true where the voter fires on the text."""
    stems = sorted({stem for voter in voters for stem in voter.stems})
    counts = count_stems(words, stems)
    n_words = words.counts()
    votes = np.zeros((len(texts), len(voters)), bool)
    for i, voter in enumerate(voters):
        if voter.pattern:
            matches = pc.match_substring_regex(texts, voter.pattern)
            votes[:, i] = matches.to_numpy(zero_copy_only=False)
        else:
            hits = counts[:, np.isin(stems, voter.stems)].sum(axis=1)
            votes[:, i] = hits >= np.maximum(voter.min_hits, voter.min_share * n_words)
    return votes
