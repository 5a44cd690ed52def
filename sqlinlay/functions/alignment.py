"""Longest common subsequence (LCS) alignment, the only text operation Spark cannot do natively."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate, takewhile
from operator import eq

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlinlay.functions.text import ColumnOrName


def align_indices(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the index in ``new`` of each element of ``old``, or null for unmatched elements."""

    @F.arrow_udf("array<int>")
    def align_all(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(align, old_batch.to_pylist(), new_batch.to_pylist()),
            pa.list_(pa.int32()),
        )

    return align_all(old, new)


def align(old: Sequence, new: Sequence, offset: int = 0) -> list[int | None]:
    """Compute :func:`align_indices` for a single pair of lists."""
    prefix_len = _common_prefix_length(old, new)
    suffix_len = _common_prefix_length(old[prefix_len:][::-1], new[prefix_len:][::-1])
    old_end = len(old) - suffix_len
    new_end = len(new) - suffix_len
    return [
        *range(offset, offset + prefix_len),
        *_hirschberg_align(
            old[prefix_len:old_end], new[prefix_len:new_end], offset + prefix_len
        ),
        *range(offset + new_end, offset + len(new)),
    ]


def _common_prefix_length(old: Sequence, new: Sequence) -> int:
    return sum(takewhile(bool, map(eq, old, new)))


def _hirschberg_align(old: Sequence, new: Sequence, offset: int) -> list[int | None]:
    """Align with Hirschberg's algorithm, which avoids the full dynamic programming table."""
    if len(old) <= 1 or not new:
        return [offset + new.index(item) if item in new else None for item in old]
    head = old[: len(old) // 2]
    tail = old[len(old) // 2 :]
    forward_lcs = _lcs_lengths(head, new)
    backward_lcs = _lcs_lengths(tail[::-1], new[::-1])
    split_idx = max(
        range(len(new) + 1), key=lambda i: forward_lcs[i] + backward_lcs[len(new) - i]
    )
    return align(head, new[:split_idx], offset) + align(
        tail, new[split_idx:], offset + split_idx
    )


def _lcs_lengths(old: Sequence, new: Sequence) -> list[int]:
    """Return the LCS length of ``old`` and each prefix of ``new`` (Hyyrö's bit-parallel algorithm)."""
    position_masks = defaultdict(int)
    for index, item in enumerate(new):
        position_masks[item] |= 1 << index
    row = all_ones = (1 << len(new)) - 1
    for item in old:
        matches = row & position_masks.get(item, 0)
        row = ((row + matches) | (row - matches)) & all_ones
    return [0, *accumulate(bit == "0" for bit in reversed(f"{row:0{len(new)}b}"))]
