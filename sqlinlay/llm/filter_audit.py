"""Audit a filter chain by counting the rows each step removes under every filter ordering.

Documents are aggregated into counts per group (``part``) and failure bitmask. A group's counts form
a tensor with one pass/fail axis per filter. Every metric is a contraction of that tensor with one
selector per axis: pass, fail or all. The corpus is therefore read once for all orderings, and each
group reduces to at most ``2 ** n_filters`` rows regardless of its document count.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import estimate_task_count, with_struct_fields
from sqlinlay.distributed.skew import join_salted_groups, aggregate_with_salts
from sqlinlay.functions.text import make_struct
from sqlinlay.llm.corpus import sanitize_text
from sqlinlay.sources.scratch import materialize

# Each group produces n * n! output rows: 35,280 for seven filters.
MAX_FILTERS = 7

_PASS, _FAIL, _ALL = np.array([[1, 0], [0, 1], [1, 1]], np.int64)
_METRICS = ("kept", "removed", "redundant", "unique_fails", "shapley")
_ROWS_PER_BATCH = 50_000


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Compute the statistics used by common filters for each ``(doc_id, source, text)`` row.

    Returns ``doc_id``, ``source``, ``n_chars`` (code points), ``n_words`` (split on ASCII
    whitespace), ``n_distinct_words`` (case-sensitive), ``n_capitals`` (A-Z), ``has_symbols`` (any
    of ``#$%&*|``) and ``is_copy`` (a row with a smaller id has the same text, by SHA-256).

    Null text is treated as empty. Rows tied for the smallest id are not flagged as duplicates, and
    a null id is neither smaller nor greater than any other. Other columns are ignored. The task
    that reads a very long text holds its word list in memory; text is never shuffled.
    """
    texts_df = docs.select(
        "doc_id", "source", F.inline(F.array(make_struct(text=sanitize_text())))
    )
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]++"), 0)
    stats_df = materialize(
        with_struct_fields(texts_df, make_struct(words=words)).select(
            "doc_id",
            "source",
            F.length("text").cast("long").alias("n_chars"),
            F.size("words").cast("long").alias("n_words"),
            F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
            F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
            F.col("text").rlike("[#$%&*|]").alias("has_symbols"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
    )
    groups_df = aggregate_with_salts(
        stats_df, ["digest"], by="doc_id", n=F.count("*"), first=F.min("doc_id")
    )
    is_duplicate = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    joined_df = join_salted_groups(
        stats_df, groups_df.filter("n > 1"), ["digest"], by="doc_id"
    )
    return joined_df.withColumn("is_copy", is_duplicate).drop("digest", "n", "first")


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, with its ``filter``.

    ``fail_conditions`` maps each filter name to the condition under which a row fails it.
    ``filter_order`` is the names joined by ``separator``. The metrics are row counts within each
    ``part``, including zeros:

    - ``kept`` and ``removed``: rows remaining after the step, and rows dropped by it;
    - ``redundant``: rows that fail the step's filter but were removed earlier;
    - ``unique_fails``: rows that fail only this filter;
    - ``shapley``: the filter's ``removed`` summed over all orderings (n! times its Shapley value);
    - one column per entry in ``losses``: rows removed by the step that meet the entry's condition.

    A null condition is treated as false, and a null ``part`` as the empty string. Duplicate rows
    are all counted, other columns are ignored, and empty input returns no rows.
    """
    losses = losses or {}
    if not 1 <= len(fail_conditions) <= MAX_FILTERS:
        raise ValueError(f"all orders can be listed for 1 to {MAX_FILTERS} filters")
    bitmask = F.lit(0)
    for condition in fail_conditions.values():
        bitmask = 2 * bitmask + F.when(condition, 1).otherwise(0)
    flags = [F.lit(True), *losses.values()]
    encoded_df = df.select(F.coalesce(part.cast("string"), F.lit("")), bitmask, *flags)
    encoded_df = encoded_df.toDF(
        "part", "pattern", *(f"mark{n}" for n in range(len(flags)))
    )
    counts = F.array(*map(F.count_if, encoded_df.columns[2:])).alias("counts")
    # Repartition explicitly: AQE would coalesce these small partitions despite their large output.
    counts_df = (
        encoded_df.groupBy("part", "pattern")
        .agg(counts)
        .repartition(estimate_task_count(df), "part")
    )
    grouped_df = counts_df.groupBy("part").agg(
        F.collect_list(F.struct("pattern", "counts")).alias("cells")
    )
    metrics_schema = ", ".join(f"`{name}` long" for name in (*_METRICS, *losses))
    return grouped_df.mapInArrow(
        partial(_audit_batches, list(fail_conditions), list(losses), separator),
        f"part string, filter_order string, step int, filter string, {metrics_schema}",
    )


def _audit_batches(
    filters: list[str],
    losses: list[str],
    separator: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    n = len(filters)
    steps = [(order, pos) for order in permutations(range(n)) for pos in range(n)]
    step_columns = {
        "filter_order": pa.array(
            separator.join(filters[x] for x in order) for order, _ in steps
        ),
        "step": pa.array([pos + 1 for _, pos in steps], pa.int32()),
        "filter": pa.array(filters[order[pos]] for order, pos in steps),
    }
    is_current = np.array(
        [[axis == order[pos] for axis in range(n)] for order, pos in steps]
    )
    is_earlier = np.array(
        [[axis in order[:pos] for axis in range(n)] for order, pos in steps]
    )
    groups_per_batch = max(1, _ROWS_PER_BATCH // len(steps))
    for batch in batches:
        for start in range(0, len(batch), groups_per_batch):
            groups = batch.slice(start, groups_per_batch)
            metrics = _compute_metrics(
                _build_count_tensors(groups["cells"], n), is_current, is_earlier
            )
            group_idx, step_idx = np.divmod(
                np.arange(len(groups) * len(steps)), len(steps)
            )
            columns = {"part": groups["part"].take(group_idx)}
            columns |= {
                name: values.take(step_idx) for name, values in step_columns.items()
            }
            columns |= {
                name: x.ravel() for name, x in zip((*_METRICS, *losses), metrics)
            }
            yield pa.record_batch(columns)


def _build_count_tensors(cells: pa.ListArray, n_filters: int) -> np.ndarray:
    """Build counts indexed by group, flag (all rows, then each loss) and pass/fail per filter."""
    bitmasks, counts = cells.flatten().flatten()
    counts = counts.flatten().to_numpy().reshape(len(bitmasks), -1)
    group_idx = np.repeat(np.arange(len(cells)), cells.value_lengths())
    tensors = np.zeros((len(cells), counts.shape[1], 2**n_filters), np.int64)
    tensors[group_idx, :, bitmasks.to_numpy()] = counts
    return tensors.reshape(*tensors.shape[:2], *[2] * n_filters)


def _compute_metrics(
    tensors: np.ndarray, is_current: np.ndarray, is_earlier: np.ndarray
) -> Sequence[np.ndarray]:
    """Return :data:`_METRICS` followed by the losses, each indexed by group and step."""
    n = is_current.shape[1]
    group_axis, flag_axis, step_axis = n, n + 1, n + 2

    def contract(
        counts: np.ndarray, earlier: np.ndarray, current: np.ndarray, later: np.ndarray
    ):
        selectors = np.select(
            [is_earlier[..., None], is_current[..., None]], [earlier, current], later
        )
        operands = [
            x for axis in range(n) for x in (selectors[:, axis], [step_axis, axis])
        ]
        return np.einsum(
            counts,
            [group_axis, flag_axis, *range(n)],
            *operands,
            [flag_axis, group_axis, step_axis],
            optimize=True,
        )

    total_counts = tensors[:, :1]
    removed, *loss_counts = contract(tensors, _PASS, _FAIL, _ALL)
    [kept] = contract(total_counts, _PASS, _PASS, _ALL)
    [failed] = contract(total_counts, _ALL, _FAIL, _ALL)
    [unique_fails] = contract(total_counts, _PASS, _FAIL, _PASS)
    shapley = (removed @ is_current) @ is_current.T
    return [kept, removed, failed - removed, unique_fails, shapley, *loss_counts]
