"""Detect benchmark contamination with approximate string matching based on the q-gram lemma.

A passage of ``m`` characters that matches with at most ``k`` edits shares at least
``m + 1 - q * (k + 1)`` q-grams with the matched text, all on ``k + 1`` adjacent diagonals. Shared
q-grams are counted in overlapping bands of diagonals, first per item and then per passage, and only
bands that reach this bound are aligned. The filter has no false negatives within the edit budget.

The benchmark is broadcast, so the corpus is read once and not shuffled. Each task builds its own
index, one block of bounded size at a time.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.llm import batches
from sqlinlay.llm.corpus import doc_key, sanitize_text, exclude_documents
from sqlinlay.sources.scratch import materialize

# Q-gram length. Eight characters, truncated to one byte each, fit in a 64-bit word.
Q = 8

# Bytes of benchmark text broadcast to the executors per scan of the documents.
BYTES_PER_SCAN = 128 << 20

# With multiple blocks, buffer this much text per pass so that search time dominates index builds.
_BYTES_PER_INDEX_PASS = 32 << 20

_MATCH_SCHEMA = "item_id long, start long, end long, edits int, length int"
_PADDING_CHAR = chr(0xFFFF)
_POSITIONS_AT_ONCE = 1 << 18
_HIT_BATCH_SIZE = 1 << 21
_BAND_BATCH_SIZE = 1 << 12


class MatchRule(NamedTuple):
    """Matching thresholds that define a leak.

    A document leaks an item if it contains one of the item's passages. A passage may differ by
    ``error_rate`` edits per character, capped so that at least one q-gram stays intact. Passages of
    ``passage_chars`` use a stride of one edit budget, so every verbatim excerpt of that length
    minus the budget is found: 72 characters by default. Additional passages of up to twice the
    length tolerate clustered edits.

    A shorter item is a single passage. With ``mask_runs``, short tandem repeats, such as a line of
    dashes, count towards neither a passage's length nor its budget. Passages below ``min_chars``
    are discarded, and an item with no remaining passages must match exactly and in full. Items
    under ``min_bytes`` are too short to indicate a leak; see :func:`find_skipped_items`. Matching
    ignores case and the type of whitespace.
    """

    error_rate: float = 0.1
    passage_chars: int = 80
    min_chars: int = 24
    min_bytes: int = 12
    mask_runs: bool = True


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Return one row per document and leaked benchmark item.

    ``benchmark`` has columns ``(item_id, text)``, and the result has columns
    ``(doc_id, doc_key, item_id, start, end, n_passages, error_rate)``. ``start`` and ``end``
    (exclusive) span the matching passages in code points, and ``error_rate`` is that of the best
    match. A task keeps the index for about ``block_chars`` benchmark characters in memory at a
    time, and needs about eight times the byte size of a very long text.

    Null and empty texts never match, on either side. Null ids are reported like any other id.
    Duplicate rows count once, other columns are ignored, and empty input returns no rows.
    """
    items = materialize(_prepare_items(benchmark).filter(_meets_min_length(rule)))
    n_scans = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / BYTES_PER_SCAN
    )
    bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_scans))
    scans = (
        _scan(docs, items.filter(bucket == n), rule, block_chars)
        for n in range(n_scans)
    )
    return (
        reduce(DataFrame.union, scans)
        .distinct()
        .groupBy("doc_id", "doc_key", "item_id")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.count("*").alias("n_passages"),
            F.min(F.col("edits") / F.col("length")).alias("error_rate"),
        )
    )


def summarize_leaks_by_document(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`find_leaks` for each row of ``docs``.

    Returns ``(doc_id, contaminated, n_items, leaks)``, where ``leaks`` is a comma-separated list of
    ``item_id:start:end`` sorted by position.
    """
    spans = F.sort_array(F.collect_list(F.struct("start", "end", "item_id")))
    formatted = F.transform(
        spans, lambda x: F.format_string("%d:%d:%d", x.item_id, x.start, x.end)
    )
    summary_df = leaks.groupBy("doc_id", "doc_key").agg(
        F.count("*"), F.array_join(formatted, ",")
    )
    summary_df = summary_df.toDF("id", "key", "n_items", "leaks")
    join_condition = F.col("doc_id").eqNullSafe(F.col("id")) & (
        F.col("doc_key") == F.col("key")
    )
    return (
        docs.select("doc_id", doc_key().alias("doc_key"))
        .join(summary_df, join_condition, "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            F.coalesce("leaks", F.lit("")).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_leaks`, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, rule))


def find_skipped_items(
    benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return ``(item_id, text)`` for items too short to search for, including null or empty."""
    return _prepare_items(benchmark).filter(~_meets_min_length(rule))


def _prepare_items(benchmark: DataFrame) -> DataFrame:
    text = F.regexp_replace(sanitize_text(), r"^\s+|(?<!\s)\s++\z", "")
    return benchmark.select(
        F.col("item_id").cast("long"), text.alias("text")
    ).distinct()


def _meets_min_length(rule: MatchRule) -> Column:
    return F.octet_length("text") >= max(1, rule.min_bytes)


def _scan(
    docs: DataFrame, items: DataFrame, rule: MatchRule, block_chars: int
) -> DataFrame:
    table = items.toArrow()
    block_ids = np.cumsum(pc.utf8_length(table["text"]).to_numpy()) // block_chars
    blocks = [
        table.filter(block_ids == block_id) for block_id in batches.distinct(block_ids)
    ]
    blocks_bc = docs.sparkSession.sparkContext.broadcast(blocks)
    texts_df = docs.select(
        "doc_id", doc_key().alias("doc_key"), sanitize_text().alias("text")
    )
    schema = f"doc_id {texts_df.dtypes[0][1]}, doc_key long, {_MATCH_SCHEMA}"
    matches_df = materialize(
        batches.map_batches(partial(_search_blocks, blocks_bc, rule), schema, texts_df)
    )
    blocks_bc.destroy()
    return matches_df


def _search_blocks(
    blocks: Broadcast, rule: MatchRule, parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_index = lru_cache(maxsize=1)(
        lambda block_id: _build_index(blocks.value[block_id], rule)
    )
    for group in _group_batches(
        parts, _BYTES_PER_INDEX_PASS if len(blocks.value) > 1 else 0
    ):
        for index in map(get_index, range(len(blocks.value))):
            for batch in group:
                match_lists = pa.concat_arrays(
                    [
                        _search_passages(index, x)
                        for x in batches.iter_chunks(batch["text"])
                    ]
                )
                doc_keys = batch.select(["doc_id", "doc_key"]).take(
                    match_lists.value_parent_indices()
                )
                matches = pa.RecordBatch.from_struct_array(match_lists.flatten())
                names = doc_keys.column_names + matches.column_names
                yield pa.record_batch(doc_keys.columns + matches.columns, names)


def _group_batches(
    parts: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer = []
    for batch in parts:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= n_bytes:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


class _PassageIndex(NamedTuple):
    """Passages sorted by start offset, with an inverted index from q-gram hashes to positions.

    ``whole_items`` is an exact-match automaton for items without passages. Its values are lists of
    ``(item_id, length)``.
    """

    chars: np.ndarray
    whole_items: ahocorasick.Automaton
    item_ids: pa.Array
    starts: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    bounds: np.ndarray
    is_used: np.ndarray
    slot_offsets: np.ndarray
    posting_items: np.ndarray
    posting_places: np.ndarray

    def band_step(self) -> int:
        """Return the band stride. Bands are twice this wide, so any alignment fits within one."""
        return 1 << int(self.budgets.max(initial=0)).bit_length()


def _build_index(items: pa.Table, rule: MatchRule) -> _PassageIndex:
    chars, offsets = _normalize_code_points(items["text"].combine_chunks())
    sizes = np.diff(offsets)
    positions = batches.concat_ranges(
        offsets[:-1], np.maximum(sizes - Q + 1, 0)
    ).astype(np.int32)
    if rule.mask_runs:
        positions = positions[
            ~_is_tandem_repeat(chars, np.repeat(np.arange(len(sizes)), sizes))[
                positions
            ]
        ]
    starts, ends = _split_passages(offsets, rule)
    n_grams = np.searchsorted(positions, ends - Q, side="right") - np.searchsorted(
        positions, starts
    )
    is_long_enough = n_grams + Q - 1 >= max(Q, rule.min_chars)
    starts, ends, n_grams = (
        starts[is_long_enough],
        ends[is_long_enough],
        n_grams[is_long_enough],
    )
    budgets = _max_edits(n_grams + Q - 1, rule)
    passages = starts, ends - starts, budgets, n_grams - Q * budgets

    qgram_items, passage_items = (
        np.searchsorted(offsets, x, side="right") - 1 for x in (positions, starts)
    )
    n_slots = 8 << len(chars).bit_length()
    slots = _hash_qgrams(chars, n_slots)[positions]
    order = np.argsort(slots, kind="stable")
    counts = np.bincount(slots, minlength=n_slots)
    hash_table = (
        counts > 0,
        batches.counts_to_offsets(counts).astype(np.int32),
        qgram_items[order],
        positions[order],
    )

    item_ids = items["item_id"].combine_chunks()
    automaton = ahocorasick.Automaton()
    for item_idx in np.setdiff1d(np.arange(len(sizes)), passage_items):
        text = _decode_code_points(chars[offsets[item_idx] : offsets[item_idx + 1]])
        entry = item_ids[item_idx].as_py(), len(text)
        automaton.add_word(text, [*automaton.get(text, ()), entry])
    automaton.make_automaton()
    return _PassageIndex(
        chars, automaton, item_ids.take(passage_items), *passages, *hash_table
    )


def _is_tandem_repeat(chars: np.ndarray, item_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the q-grams that recur within ``Q`` characters in the same item."""
    is_repeated = np.zeros(len(chars), bool)
    for period in range(1, Q + 1):
        is_equal = (chars[period:] == chars[:-period]) & (
            item_indices[period:] == item_indices[:-period]
        )
        prefix_sums = batches.counts_to_offsets(is_equal)
        repeat_starts = np.flatnonzero(prefix_sums[Q:] - prefix_sums[:-Q] == Q)
        is_repeated[repeat_starts] = is_repeated[repeat_starts + period] = True
    return is_repeated


def _split_passages(offsets: np.ndarray, rule: MatchRule) -> np.ndarray:
    """Split the items delimited by ``offsets`` into distinct passages, as start and end rows."""
    sizes = np.diff(offsets)
    length = max(Q, rule.passage_chars)
    widths = np.minimum(sizes, length)
    strides = np.maximum(1, _max_edits(widths, rule))
    counts = -((widths - sizes) // strides) + 1
    item_idx = np.repeat(np.arange(len(sizes)), counts)
    shifts = batches.concat_ranges(np.zeros_like(counts), counts) * strides[item_idx]
    starts = offsets[item_idx] + np.minimum(shifts, (sizes - widths)[item_idx])
    sliding_windows = np.stack([starts, starts + widths[item_idx]])

    n_halves = 2 * np.maximum(1, sizes // length)
    item_idx = np.repeat(np.arange(len(sizes)), n_halves - 1)
    half_idx = batches.concat_ranges(np.zeros_like(n_halves), n_halves - 1)
    long_windows = np.stack(
        [
            offsets[item_idx] + n * sizes[item_idx] // n_halves[item_idx]
            for n in (half_idx, half_idx + 2)
        ]
    )
    return np.unique(np.hstack([sliding_windows, long_windows]), axis=1).copy()


def _max_edits(lengths: np.ndarray, rule: MatchRule) -> np.ndarray:
    return np.minimum(
        (lengths * rule.error_rate + 1e-9).astype(np.int64), lengths // Q - 1
    )


def _search_passages(index: _PassageIndex, texts: pa.Array) -> pa.Array:
    """Return, for each text, the best match of every passage it contains."""
    # Pad by more than the largest edit budget so that no alignment crosses into the next text.
    padding = index.band_step()
    chars, offsets = _normalize_code_points(
        batches.wrap_texts(texts, _PADDING_CHAR, _PADDING_CHAR * padding)
    )
    text_starts = offsets + len(_PADDING_CHAR)
    alignments = [np.empty((4, 0), np.int64)]
    for start in range(0, len(chars) if len(index.starts) else 0, _POSITIONS_AT_ONCE):
        for passages, diagonals in _find_candidate_bands(
            index, chars, start, _POSITIONS_AT_ONCE
        ):
            for batch_start in range(0, len(passages), _BAND_BATCH_SIZE):
                batch_slice = slice(batch_start, batch_start + _BAND_BATCH_SIZE)
                alignments.append(
                    _align_bands(
                        index, chars, passages[batch_slice], diagonals[batch_slice]
                    )
                )
    passages, starts, ends, edits = np.hstack(alignments)
    rows = np.searchsorted(offsets, (starts + ends) // 2, side="right") - 1
    order = np.lexsort((ends, starts, edits, passages, rows))
    best = order[batches.mark_run_starts((rows * len(index.starts) + passages)[order])]
    rows, passages = rows[best], passages[best]
    matches = batches.make_struct_array(
        item_id=index.item_ids.take(passages),
        start=np.maximum(starts[best] - text_starts[rows], 0),
        end=np.minimum(ends[best], offsets[rows + 1] - padding) - text_starts[rows],
        edits=edits[best].astype(np.int32),
        length=index.lengths[passages].astype(np.int32),
    )
    if len(index.whole_items):
        exact_rows, exact_matches = _find_exact_matches(
            index.whole_items, chars, text_starts
        )
        rows = np.append(rows, exact_rows)
        matches = pa.concat_arrays(
            [matches, pa.array(exact_matches, matches.type)]
        ).take(rows.argsort())
    return batches.group_values_by_row(matches, np.sort(rows), len(texts))


def _find_exact_matches(
    items: ahocorasick.Automaton, chars: np.ndarray, text_starts: np.ndarray
) -> tuple[list[int], list[tuple]]:
    """Return the row indices and matches for the first occurrence of each item in each text."""
    first_matches = {}
    text_starts = text_starts.tolist()
    for last_pos, entries in items.iter(_decode_code_points(chars)):
        row = bisect_right(text_starts, last_pos) - 1
        for item_id, length in entries:
            end = last_pos + 1 - text_starts[row]
            first_matches.setdefault(
                (row, item_id, length), (item_id, end - length, end, 0, length)
            )
    return [row for row, *_ in first_matches], list(first_matches.values())


def _find_candidate_bands(
    index: _PassageIndex, chars: np.ndarray, start: int, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the passage indices and first diagonals of bands that meet the q-gram bound.

    Covers matches that begin in ``chars[start : start + size]``.
    """
    step = index.band_step()
    overlap = (int(index.lengths.max(initial=0)) // step + 3) * step
    slots = _hash_qgrams(chars[start : start + size + overlap], len(index.is_used))
    text_positions = np.flatnonzero(index.is_used[slots])
    range_starts = index.slot_offsets[slots[text_positions]]
    counts = index.slot_offsets[slots[text_positions] + 1] - range_starts
    bounds = index.bounds
    if not len(text_positions):
        return
    if counts.sum() <= _HIT_BATCH_SIZE or size <= overlap:
        # Passages overlap heavily, so drop isolated hits before expanding to one hit per passage.
        postings = batches.concat_ranges(range_starts, counts)
        text_positions = np.repeat(text_positions, counts)
        pattern_positions = index.posting_places[postings]
        strips = (
            index.posting_items[postings] * np.int64(1 << 32)
            + (text_positions - pattern_positions) // step
        )
        order = np.argsort(strips)
        dense_hits = order[_is_in_dense_strip(strips[order], bounds.min())]
        text_positions = text_positions[dense_hits]
        pattern_positions = pattern_positions[dense_hits]
        range_starts = np.searchsorted(
            np.maximum.accumulate(index.starts + index.lengths), pattern_positions + Q
        )
        counts = (
            np.searchsorted(index.starts, pattern_positions, side="right")
            - range_starts
        )
    if counts.sum() > _HIT_BATCH_SIZE and size > overlap:
        yield from _find_candidate_bands(index, chars, start, size // 2)
        yield from _find_candidate_bands(index, chars, start + size // 2, size // 2)
        return
    passages = batches.concat_ranges(range_starts, counts)
    pattern_positions = np.repeat(pattern_positions, counts) - index.starts[passages]
    diagonals = np.repeat(text_positions + overlap, counts) - pattern_positions
    n_strips = (size + 2 * overlap) // step + 2
    is_in_passage = pattern_positions + Q <= index.lengths[passages]
    strips = np.sort((passages * n_strips + diagonals // step)[is_in_passage])
    dense_strips = batches.distinct(strips[_is_in_dense_strip(strips, bounds.min())])
    bands = batches.distinct(np.concatenate([dense_strips - 1, dense_strips]))
    n_hits = np.searchsorted(strips, bands + 2) - np.searchsorted(strips, bands)
    passages, strip_idx = np.divmod(
        bands[n_hits >= bounds[bands // n_strips]], n_strips
    )
    yield passages, start + strip_idx * step - overlap


def _is_in_dense_strip(strips: np.ndarray, bound: int) -> np.ndarray:
    """Return a mask of the sorted hits in adjacent strip pairs with at least ``bound`` hits."""
    shifted = strips[bound - 1 :]
    window_starts = np.flatnonzero(shifted - strips[: len(shifted)] <= 1)
    deltas = np.zeros(len(strips) + 1, np.int32)
    deltas[window_starts] += 1
    deltas[window_starts + bound] -= 1
    return np.cumsum(deltas[:-1]) > 0


def _align_bands(
    index: _PassageIndex, chars: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Compute banded edit distance, vectorized across bands.

    Returns rows of passage, start, end and edits. Each DP cell stores ``edits * width + offset``,
    where ``offset`` identifies the diagonal within the band on which its path began.
    """
    width = 2 * index.band_step()
    band_offsets = np.arange(width, dtype=np.int32)[:, None]
    cells = np.repeat(band_offsets, len(passages), axis=1)
    alignments, n_read = [], 0
    while len(passages):
        text_chars = chars.take(diagonals + n_read + band_offsets, mode="clip")
        is_mismatch = text_chars != index.chars[index.starts[passages] + n_read]
        row = cells + is_mismatch * np.int32(width)
        np.minimum(row[:-1], cells[1:] + width, out=row[:-1])
        cells = np.minimum.accumulate(row - band_offsets * width) + band_offsets * width
        n_read += 1
        edits, start_offsets = np.divmod(cells.min(axis=0), width)
        is_within_budget = edits <= index.budgets[passages]
        is_complete = n_read == index.lengths[passages]
        if (is_match := is_within_budget & is_complete).any():
            ends = diagonals + n_read + cells.argmin(axis=0)
            alignments.append(
                np.stack([passages, diagonals + start_offsets, ends, edits])[
                    :, is_match
                ]
            )
        if not (is_active := is_within_budget & ~is_complete).all():
            passages = passages[is_active]
            diagonals = diagonals[is_active]
            cells = cells[:, is_active]
    return np.hstack([np.empty((4, 0), np.int64), *alignments])


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    chars, offsets = batches.to_code_points(pc.utf8_lower(texts))
    return np.maximum(chars, ord(" ")), offsets


def _decode_code_points(chars: np.ndarray) -> str:
    return chars.tobytes().decode("utf-32-le")


def _hash_qgrams(chars: np.ndarray, n_slots: int) -> np.ndarray:
    """Hash the q-gram at each position to a table slot. Collisions only add candidate bands."""
    if len(chars) < Q:
        return np.empty(0, np.int64)
    qgrams = np.ndarray(len(chars) - Q + 1, "<u8", chars.astype(np.uint8), strides=1)
    hashes = qgrams * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(65 - n_slots.bit_length())).view(np.int64)
