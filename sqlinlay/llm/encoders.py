"""Inside a task: a tokenizer's counts, and the token boundaries at which encodings can be spliced.

A boundary in the encoding of an excerpt is *stable* if it has two properties, whatever text follows
the excerpt: the tokens before it stay as they are, and the tokens after it depend on nothing before
it. Each encoder says why that holds for the boundaries it offers.
"""

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sqlinlay.llm import batches

Vocabulary = Tokenizer | SentencePieceProcessor


class WordEncoder:
    """For ``tokenizers`` files, which split a text into words and encode each word by itself.

    Special strings and words are matched from left to right without looking back, so two scans that
    start a word at the same place agree from there on. An excerpt's end can only disturb a special
    string that it cuts, and the words that had to look that far to end: the last two before it. A
    word's start is therefore stable if it keeps this distance from the ends.
    """

    _GUARD_WORDS = 2
    _WORDS_PER_STRING = 48
    _TEXTS_AT_ONCE = 16
    _LOCAL_STEPS = frozenset(
        "Sequence NFC NFD NFKC NFKD Lowercase Replace BertNormalizer ByteLevel Split Whitespace "
        "WhitespaceSplit Metaspace Digits Punctuation BertPreTokenizer".split()
    )
    # Anchors and look-arounds, apart from the test for one more blank, "(?!\S)".
    _LOOKS_FAR = re.compile(r"\(\?(?:=|<[=!]|!(?!\\+S\)))|\\[bBAzZG]|(?<!\[)\^|\$")

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._specials = tokenizer.get_added_tokens_decoder().values()
        self._guard_chars = max(
            (len(token.content) for token in self._specials), default=0
        )

    def can_splice(self) -> bool:
        """Whether the tokenizer has only steps for which the argument above holds."""
        setup = json.loads(self._tokenizer.to_str())
        steps = json.dumps([setup["normalizer"], setup["pre_tokenizer"]])
        is_known = self._LOCAL_STEPS.issuperset(re.findall(r'"type": "(\w+)"', steps))
        return (
            bool(setup["pre_tokenizer"])
            and is_known
            and not self._LOOKS_FAR.search(steps)
        )

    def count_many(self, texts: pa.Array) -> np.ndarray:
        """:meth:`count`, which encodes each distinct word only once where that is the same."""
        if not self._splits_before_blanks():
            return np.array(self.count(texts.to_pylist()), np.int64)
        data, ends = batches.pack_texts(texts)
        codes = np.frombuffer(data, np.uint8)
        is_cut = (
            (codes[:-1] > ord(" ")) & (codes[:-1] <= ord("~")) & (codes[1:] == ord(" "))
        )
        cuts = batches.distinct(np.append(np.flatnonzero(is_cut) + 1, ends))
        words = batches.unpack_texts(data, cuts).dictionary_encode()
        n_before = batches.counts_to_offsets(
            self._count_words(words.dictionary)[words.indices.to_numpy()]
        )
        return np.diff(n_before[np.searchsorted(cuts, ends)])

    def count(self, texts: list[str]) -> list[int]:
        return list(map(len, self._encode(texts)))

    def stable_boundaries(self, excerpt: str) -> tuple[np.ndarray, np.ndarray]:
        """Their places in code points, and the number of tokens before each."""
        encoding = self._tokenizer.encode(excerpt, add_special_tokens=False)
        starts, ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
        firsts = np.flatnonzero(np.diff(encoding.word_ids)) + 1
        # Normalising can make several words of one character; no place lies between those.
        firsts = firsts[
            (starts[firsts] >= ends[firsts - 1]) & (starts[firsts] < ends[firsts])
        ]
        clearance = np.minimum(starts[firsts], len(excerpt) - starts[firsts])
        firsts = firsts[clearance >= self._guard_chars][
            self._GUARD_WORDS : -self._GUARD_WORDS
        ]
        return starts[firsts], firsts

    def _splits_before_blanks(self) -> bool:
        """The byte-level pattern has no word in which a blank follows a visible character."""
        split = self._tokenizer.pre_tokenizer
        is_plain = (
            isinstance(split, ByteLevel)
            and split.use_regex
            and not split.add_prefix_space
        )
        takes_blanks = any(
            token.rstrip or " " in token.content for token in self._specials
        )
        return is_plain and self._tokenizer.normalizer is None and not takes_blanks

    def _count_words(self, words: pa.Array) -> np.ndarray:
        """Words from between two such cuts are strung together, and told apart by their bytes."""
        is_inner = pc.match_substring_regex(words, "(?s)^ .*[!-~]$").to_numpy(
            zero_copy_only=False
        )
        data, ends = batches.pack_texts(words.filter(is_inner))
        strings = batches.unpack_texts(
            data, np.append(ends[: -1 : self._WORDS_PER_STRING], ends[-1])
        )
        ids = chain.from_iterable(
            each.ids for each in self._encode(strings.to_pylist())
        )
        token_ends = batches.counts_to_offsets(
            self._token_bytes[np.fromiter(ids, np.int64)]
        )
        if token_ends[-1] != len(data):
            return np.array(self.count(words.to_pylist()), np.int64)
        counts = np.empty(len(words), np.int64)
        counts[is_inner] = np.diff(np.searchsorted(token_ends, ends))
        counts[~is_inner] = self.count(words.filter(~is_inner).to_pylist())
        return counts

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """A byte-level token is spelled with one character per byte, a special one as it is."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in self._specials:
            sizes[vocabulary[token.content]] = len(token.content.encode())
        return sizes

    def _encode(self, texts: list[str]) -> Iterator[Encoding]:
        # A task owns one core, while the library would start a thread on each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for some in batched(texts, self._TEXTS_AT_ONCE):
            yield from self._tokenizer.encode_batch_fast(some, add_special_tokens=False)


class PieceEncoder:
    """For SentencePiece models, which cut a whole text into pieces of their vocabulary.

    No piece can span two characters that stand side by side in none of the vocabulary's, so both
    sides of such a place are cut independently. It is stable unless normalising may still change
    those characters, which it can only in the outermost stretches of an excerpt.
    """

    _GUARD_STRETCHES = 2

    def __init__(self, processor: SentencePieceProcessor):
        self._processor = processor

    def can_splice(self) -> bool:
        return True

    def count_many(self, texts: pa.Array) -> np.ndarray:
        return np.array(self.count(texts.to_pylist()), np.int64)

    def count(self, texts: list[str]) -> list[int]:
        return list(map(len, self._processor.encode(texts, num_threads=1)))

    def stable_boundaries(self, excerpt: str) -> tuple[np.ndarray, np.ndarray]:
        """Their places in code points, and the number of tokens before each."""
        encoding = self._processor.encode(excerpt, out_type="offset_mapping")
        spans = encoding["offsets"]
        # The byte pieces of a character without a piece of its own all stand for that character.
        spelled = [
            excerpt[start : start + 1] if self._processor.is_byte(number) else piece
            for number, piece, (start, _) in zip(
                encoding["ids"], encoding["pieces"], spans
            )
        ]
        starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
        is_apart = [
            left[-1:] + right[:1] not in self._pairs
            for left, right in pairwise(spelled)
        ]
        firsts = np.flatnonzero(np.array(is_apart, bool) & (starts < ends)[:-1]) + 1
        firsts = firsts[self._GUARD_STRETCHES : -self._GUARD_STRETCHES]
        return starts[firsts], firsts

    @cached_property
    def _pairs(self) -> set[str]:
        pieces = map(self._processor.id_to_piece, range(len(self._processor)))
        return {left + right for piece in pieces for left, right in pairwise(piece)}


Encoder = WordEncoder | PieceEncoder


def load_vocabulary(path: str) -> Vocabulary:
    """A ``.json`` or ``.model`` tokenizer, set to add, cut and pad nothing."""
    if not os.path.isfile(path):
        raise FileNotFoundError(f"no such tokenizer: {path}")
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path)
    if not path.endswith(".json"):
        raise ValueError(f"a tokenizer is a .json or a .model file, not {path}")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # All that is left for a post-processor to do is to trim the offsets.
    tokenizer.post_processor = None
    return tokenizer


def create_encoder(vocabulary: Vocabulary) -> Encoder:
    return (WordEncoder if isinstance(vocabulary, Tokenizer) else PieceEncoder)(
        vocabulary
    )
