"""Helpers for processing Arrow batches of text as flat NumPy arrays on the executors."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlinlay.llm.corpus import sanitize_text

CHUNK_BYTES = 2 << 20
_BYTES_PER_ROW = 256

# Several copies of each batch are held off-heap, so Spark's 64 MB default is too large.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_translation_table(separators: bytes, *, lower: bool) -> bytes:
    """Build a byte translation table mapping ``separators`` to spaces and optionally A-Z to a-z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


_ASCII_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())
PRESERVE_CASE = build_translation_table(b"", lower=False)
LOWER_CASE = build_translation_table(b"", lower=True)
LOWER_ALPHANUMERIC = build_translation_table(_ASCII_PUNCTUATION, lower=True)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts, flattened in row order."""

    vocabulary: pa.Array
    ids: np.ndarray  # vocabulary index of each token
    rows: np.ndarray  # row index of each token's source text
    n_texts: int

    def counts(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.rows, np.arange(self.n_texts + 1)))


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of whole, non-null texts."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(texts)])

    _configure_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)(sanitize_text(text))


def map_batches(
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    df: DataFrame,
) -> DataFrame:
    """Run ``mapInArrow`` with a batch size limit suited to text data."""
    _configure_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def _configure_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch limit to :data:`BATCH_BYTES` unless one is already set."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``chunk_bytes``, or a single larger text, to bound memory usage."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    )
    start = 0
    while start < len(texts):
        byte_limit = chunk_bytes + (cumulative_bytes[start - 1] if start else 0)
        stop = max(
            start + 1, int(np.searchsorted(cumulative_bytes, byte_limit, side="right"))
        )
        yield texts[start:stop]
        start = stop
    pa.default_memory_pool().release_unused()


def pack_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def unpack_texts(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Rebuild a string array from the output of :func:`pack_texts`."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers).cast(
        pa.string()
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their boundary offsets."""
    code_points = np.frombuffer(
        pack_texts(texts)[0].decode().encode("utf-32-le"), np.uint32
    )
    return code_points, counts_to_offsets(pc.utf8_length(texts).to_numpy())


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(prefix, texts.cast(pa.string()), suffix, "")


def split_words(texts: pa.Array, table: bytes) -> TokenizedTexts:
    """Apply a table from :func:`build_translation_table`, then split on ASCII whitespace."""
    data, offsets = pack_texts(texts)
    tokens = pc.ascii_split_whitespace(unpack_texts(data.translate(table), offsets))
    encoded = tokens.flatten().dictionary_encode()
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    row_indices = np.repeat(np.arange(len(texts)), np.diff(tokens.offsets.to_numpy()))
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        row_indices[is_word],
        len(texts),
    )


def lookup_indices(strings: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each string's index in ``vocabulary``, or -1 if it is not found."""
    return pc.index_in(strings, value_set=vocabulary).fill_null(-1).to_numpy()


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine each ordered pair into one 64-bit hash, using the SplitMix64 constants."""
    mixed = left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(
        right, np.uint64
    )
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for every ``(start, count)`` pair."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mark_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[mark_run_starts(sorted_values)]


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_values_by_row(
    values: pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Group values into one list per row. The values must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
