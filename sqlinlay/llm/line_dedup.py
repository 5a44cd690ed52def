"""Corpus-wide deduplication of consecutive lines.

Duplicate detection uses only hashes. The line ranges to remove are then broadcast to the documents
or, if they are too large to broadcast, joined with a single shuffle of the texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.skew import join_salted_groups, aggregate_with_salts
from sqlinlay.functions.text import let
from sqlinlay.llm.corpus import (
    broadcast_if_small,
    doc_key,
    join_by_document,
    unique_column_name,
)
from sqlinlay.sources.scratch import materialize

WINDOW_LINES = 3

_CUTS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_lines(
    docs: DataFrame, window: int = WINDOW_LINES, *, cuts_column: str | None = None
) -> DataFrame:
    """Remove all but the first occurrence of each run of ``window`` lines from ``text``.

    Lines are split on LF and compared exactly. Occurrences are ordered by ``doc_id`` (nulls last),
    then by line number. Whitespace-only windows are treated as formatting and kept. If set,
    ``cuts_column`` holds the removed line ranges, zero-based and end-exclusive.

    All rows and other columns are preserved. Null texts and texts shorter than one window are
    unchanged, and a text with all of its lines removed becomes an empty string. Rows with the same
    ID and text count as one document and get the same result.
    """
    temp_column = unique_column_name(docs, "_cuts")
    repeated_ranges = materialize(
        find_repeated_line_ranges(docs, window)
    ).withColumnRenamed("cuts", temp_column)
    cuts = F.col(temp_column)
    updates = {
        "text": F.when(cuts.isNull(), F.col("text")).otherwise(
            _remove_line_ranges(cuts)
        )
    }
    if cuts_column:
        updates[cuts_column] = F.coalesce(cuts, F.array().cast(_CUTS_TYPE))
    joined = join_by_document(
        docs, broadcast_if_small(repeated_ranges, lists=temp_column), "left"
    )
    return joined.withColumns(updates).drop(temp_column)


def find_repeated_line_ranges(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Return ``(doc_id, doc_key, cuts)`` for documents :func:`remove_repeated_lines` modifies."""
    hashed = docs.select(
        "doc_id", doc_key().alias("doc_key"), _hash_windows(window).alias("windows")
    )
    # Use inline_outer so that Spark does not recompute the windows to filter out empty arrays.
    occurrences = hashed.select("doc_id", "doc_key", F.inline_outer("windows"))
    occurrences = materialize(occurrences.filter("has_content").drop("has_content"))
    keys = ["hash", "second_hash"]
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_late"), "doc_id", "doc_key", "line"
    )
    groups = aggregate_with_salts(
        occurrences, keys, by="doc_key", n=F.count("*"), earliest=F.min(sort_key)
    )
    duplicates = join_salted_groups(
        occurrences, groups.filter("n > 1"), keys, by="doc_key"
    )
    return (
        duplicates.filter(sort_key > F.col("earliest"))
        .groupBy("doc_id", "doc_key")
        .agg(F.sort_array(F.collect_set("line")).alias("starts"))
        .select(
            "doc_id",
            "doc_key",
            _merge_window_ranges(F.col("starts"), window).alias("cuts"),
        )
    )


def _hash_windows(window: int) -> Column:
    """Return each window's start line and two hashes, as one would collide in a large corpus."""

    def hash_window(lines: Column, start: Column) -> Column:
        return let(
            F.array_join(F.slice(lines, start + 1, window), "\n"),
            lambda text: F.struct(
                start.alias("line"),
                F.xxhash64(text).alias("hash"),
                F.xxhash64(F.lit(1), text).alias("second_hash"),
                (F.btrim(text, F.lit(" \t\n\v\f\r")) != "").alias("has_content"),
            ),
        )

    def build_windows(lines: Column) -> Column:
        starts = F.when(
            F.size(lines) >= window, F.sequence(F.lit(0), F.size(lines) - window)
        )
        return F.transform(starts, lambda start: hash_window(lines, start))

    return let(F.split("text", "\n"), build_windows)


def _merge_window_ranges(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into line ranges. ``starts`` must be ascending."""

    def has_gap(prev_start: Column, next_start: Column) -> Column:
        return F.coalesce(next_start - prev_start > window, F.lit(True))

    first_starts = F.filter(
        starts, lambda start, i: has_gap(F.get(starts, i - 1), start)
    )
    last_starts = F.filter(
        starts, lambda start, i: has_gap(start, F.get(starts, i + 1))
    )
    return F.zip_with(
        first_starts,
        last_starts,
        lambda first, last: F.struct(
            first.alias("start"), (last + window).alias("end")
        ),
    )


def _remove_line_ranges(cuts: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(cuts["end"], 0)
        ends = F.array_append(cuts["start"], F.size(lines))
        segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(segments), "\n")

    return let(F.split("text", "\n"), join_remaining_lines)
