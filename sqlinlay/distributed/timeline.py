"""Skew-resistant running aggregates over each key's events.

A window partitioned by key would sort a hot key's entire history in one task. Instead, rows are
range-partitioned evenly by key and sort order, and windows run within each partition. Only a key
at a partition boundary can span several partitions; for those keys, one summary row per partition
carries over the aggregate from the other partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import estimate_task_count
from sqlinlay.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """``combine`` (``F.min``, ``F.max`` or ``F.sum``) of ``value`` over preceding or following rows."""

    combine: Callable[[str], Column]
    value: Column
    looks_back: bool


def before(agg_func: Callable[[str], Column], value: Column) -> RunningAggregate:
    """Define an aggregate over the preceding rows with the same key."""
    return RunningAggregate(agg_func, value, looks_back=True)


def after(agg_func: Callable[[str], Column], value: Column) -> RunningAggregate:
    """Define an aggregate over the following rows with the same key."""
    return RunningAggregate(agg_func, value, looks_back=False)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates that ignore nulls and exclude the current row.

    ``df`` is read twice, once to sample the range boundaries.
    """

    def build_window_exprs(
        partition_cols: Sequence[str],
        leading_cols: Sequence[str],
        order_cols: Sequence[str],
    ) -> dict:
        exprs = {}
        for name, spec in columns.items():
            direction = F.asc if spec.looks_back else F.desc
            window = Window.partitionBy(*partition_cols).orderBy(
                *leading_cols, *map(direction, order_cols)
            )
            frame = window.rowsBetween(Window.unboundedPreceding, -1)
            exprs[name] = spec.combine(name).over(frame)
        return exprs

    # Range boundaries are sampled, so materialize them before anything depends on the partition IDs.
    partitioned_df = materialize(
        df.repartitionByRange(estimate_task_count(df), *keys, *order)
        .withColumn("_range", F.spark_partition_id())
        .withColumns({name: spec.value for name, spec in columns.items()})
    )
    summary = F.struct(*keys, *columns)
    carryover_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(*(spec.combine(name).alias(name) for name, spec in columns.items()))
        .groupBy("_range")
        .agg(F.array_distinct(F.array(F.min(summary), F.max(summary))).alias("edges"))
        .select("_range", F.inline("edges"))
        .withColumns(build_window_exprs(keys, [], ["_range"]))
    )
    return (
        partitioned_df.withColumn("_is_event", F.lit(True))
        .unionByName(
            carryover_df.withColumn("_is_event", F.lit(False)), allowMissingColumns=True
        )
        .withColumns(build_window_exprs([*keys, "_range"], ["_is_event"], order))
        .filter("_is_event")
        .drop("_range", "_is_event")
    )


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    later: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Join each row to its key's last event before ``time_col``, or the first after it if ``later``.

    ``events_df`` has the key columns and one struct column, which is added to the result. The
    struct's first field is the event time and its remaining fields break ties. ``inclusive``
    controls whether an event at exactly the row's time matches.
    """
    [event_col] = [column for column in events_df.columns if column not in keys]
    event_time = F.col(event_col)[events_df.schema[event_col].dataType.names[0]]
    events_sort_last = later == inclusive
    combined_df = df.withColumn("_turn", F.lit(0)).unionByName(
        events_df.withColumns(
            {time_col: event_time, "_turn": F.lit(1 if events_sort_last else -1)}
        ),
        allowMissingColumns=True,
    )
    # Salt with a row hash so that even rows with the same timestamp can span range partitions.
    salted_df = combined_df.withColumn("_lot", F.xxhash64(*combined_df.columns))
    nearest_event = (
        after(F.min, F.col(event_col)) if later else before(F.max, F.col(event_col))
    )
    joined_df = with_running_aggregates(
        salted_df, keys, [time_col, "_turn", "_lot"], **{event_col: nearest_event}
    )
    return joined_df.filter(F.col("_turn") == 0).drop("_turn", "_lot")
