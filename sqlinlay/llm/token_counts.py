"""Exact token counts for texts of any length, computed by aligning overlapping chunks.

An encoding uses over 100 times the memory of its text, so long texts are split into overlapping
chunks and repartitioned across all tasks. A chunk starts at an arbitrary character, so its first
tokens may be wrong, but two adjacent chunks encode identically after a shared stable boundary (see
:mod:`sqlinlay.llm.encoders`). The counts are spliced there: each chunk contributes its tokens
before the boundary minus the next chunk's tokens before the boundary.

If an overlap has no shared boundary, only that chunk is retried with a larger overlap. The end of
the text is always a boundary, so the retries terminate. Texts that fit in a single chunk are
counted without a shuffle.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import estimate_task_count
from sqlinlay.llm import batches
from sqlinlay.llm.corpus import unique_column_name, sanitize_text
from sqlinlay.llm.encoders import Encoder, create_encoder, load_vocabulary
from sqlinlay.sources.scratch import materialize

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 8
OVERLAP_GROWTH_FACTOR = 16

_CHUNK_SCHEMA = "key long, start long, stop long, is_last boolean, excerpt string"
_CHUNK_COUNT_SCHEMA = "key long, start long, stop long, n_tokens long"
_CHUNKS_PER_BATCH = 32


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    *,
    count_column: str = "n_tokens",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add a token count to ``docs`` that matches the tokenizer library's for each full ``text``.

    ``tokenizer`` is the path to a ``tokenizers`` (.json) or SentencePiece (.model) file on the
    driver. No BOS or EOS tokens are added, and special tokens in a text are counted as the library
    counts them. Chunk and overlap sizes never affect the result.

    Null and empty texts have zero tokens, and invalid bytes are treated as U+FFFD. Every row is
    counted, including duplicates, and empty input gives empty output. All columns are preserved,
    except that an existing ``count_column`` is overwritten. A very long text is only loaded in full
    to be split; at most one chunk, or the longest span without a stable boundary, is encoded at a
    time.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("chunks and overlaps need at least one character")
    local_vocabulary = load_vocabulary(str(tokenizer))
    vocabulary = docs.sparkSession.sparkContext.broadcast(local_vocabulary)
    whole_text_count = batches.map_texts(_WholeTextCounter(vocabulary).count, "long")
    if not create_encoder(local_vocabulary).can_splice():
        return docs.withColumn(count_column, whole_text_count)

    is_long = F.zeroifnull(F.length("text")) > chunk_chars
    key_col = unique_column_name(docs, "_key")
    total_col = unique_column_name(docs, "_total")
    long_docs = materialize(
        docs.filter(is_long).withColumn(key_col, F.monotonically_increasing_id())
    )
    texts = long_docs.select(F.col(key_col).alias("key"), sanitize_text().alias("text"))
    chunks_by_key = count_tokens_by_chunk(
        texts, vocabulary, chunk_chars, overlap_chars
    ).groupBy("key")
    counted = long_docs.join(
        chunks_by_key.agg(F.sum("n_tokens")).toDF(key_col, total_col), key_col
    )
    counted = counted.withColumn(count_column, F.col(total_col)).drop(
        key_col, total_col
    )
    return (
        docs.filter(~is_long)
        .withColumn(count_column, whole_text_count)
        .unionByName(counted)
    )


def count_tokens_by_chunk(
    texts: DataFrame, vocabulary: Broadcast, chunk_chars: int, overlap: int
) -> DataFrame:
    """Split ``(key, text)`` rows into contiguous chunks and count the tokens of each.

    Returns ``(key, start, stop, n_tokens, overlap)``, where ``n_tokens`` is the chunk's
    contribution to its text's total and ``overlap`` is the overlap size at which it aligned.
    """
    starts = F.sequence(F.lit(0), F.length("text").cast("long") - 1, F.lit(chunk_chars))
    spans = F.transform(starts, lambda start: F.array(start, start + chunk_chars))
    pending = texts.select("key", "text", spans.alias("spans"))
    completed = []
    while True:
        chunks = batches.map_batches(
            partial(_split_into_chunks, overlap, bool(completed)),
            _CHUNK_SCHEMA,
            pending,
        )
        repartitioned = chunks.repartition(estimate_task_count(texts), "key", "start")
        counts = materialize(
            batches.map_batches(
                partial(_count_chunks, vocabulary), _CHUNK_COUNT_SCHEMA, repartitioned
            )
        )
        completed.append(
            counts.dropna().withColumn("overlap", F.lit(overlap).cast("long"))
        )
        failed = counts.filter(F.col("n_tokens").isNull())
        if failed.isEmpty():
            return reduce(DataFrame.union, completed)
        spans = F.sort_array(F.collect_list(F.array("start", "stop")))
        pending = texts.join(failed.groupBy("key").agg(spans.alias("spans")), "key")
        overlap *= OVERLAP_GROWTH_FACTOR


def count_chunk_tokens(
    encoder: Encoder, excerpt: str, next_start: int, is_last: bool
) -> int | None:
    """Return a chunk's contribution to the token count, or None if it can't align with the next.

    ``next_start`` is the offset in ``excerpt`` where the next chunk starts. ``is_last`` indicates
    that the excerpt reaches the end of its text.
    """
    if is_last:
        excerpt_count, overlap_count = encoder.count([excerpt, excerpt[next_start:]])
        return excerpt_count - overlap_count
    next_offsets, next_counts = encoder.stable_boundaries(excerpt[next_start:])
    if not len(next_offsets):
        return None
    offsets, counts = encoder.stable_boundaries(excerpt)
    common, idx, next_idx = np.intersect1d(
        offsets, next_offsets + next_start, return_indices=True
    )
    return int(counts[idx[0]] - next_counts[next_idx[0]]) if len(common) else None


class _WholeTextCounter:
    """Counts tokens without chunking, using one lazily initialised encoder per task."""

    def __init__(self, vocabulary: Broadcast):
        self._vocabulary, self._encoder = vocabulary, None

    def count(self, texts: pa.Array) -> pa.Array:
        self._encoder = self._encoder or create_encoder(self._vocabulary.value)
        return pa.array(self._encoder.count_many(texts))


def _split_into_chunks(
    overlap: int, is_retry: bool, parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        (key, start, stop, stop + overlap >= len(text), text[start : stop + overlap])
        for batch in parts
        for key, text, spans in zip(*batch.to_pydict().values())
        for start, stop in (_merge_adjacent_spans(spans) if is_retry else spans)
    )
    for chunk_batch in batched(chunks, _CHUNKS_PER_BATCH):
        yield pa.record_batch(
            list(zip(*chunk_batch)), ["key", "start", "stop", "is_last", "excerpt"]
        )


def _merge_adjacent_spans(spans: list[list[int]]) -> list[list[int]]:
    """Merge adjacent failed chunks so their larger overlaps do not re-encode the same text."""
    merged = spans[:1]
    for start, stop in spans[1:]:
        if start == merged[-1][1]:
            merged[-1][1] = stop
        else:
            merged.append([start, stop])
    return merged


def _count_chunks(
    vocabulary: Broadcast, parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = create_encoder(vocabulary.value)
    for batch in parts:
        counts = [
            count_chunk_tokens(
                encoder, row["excerpt"], row["stop"] - row["start"], row["is_last"]
            )
            for row in batch.to_pylist()
        ]
        spans = batch.select(["key", "start", "stop"])
        yield spans.append_column("n_tokens", pa.array(counts, pa.int64()))
