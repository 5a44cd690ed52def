"""Joins for skewed keys that may hold a large share of all rows, such as one very large report.

Rows are salted with the hash of a distinguishing column ``by``, which spreads each key across
several tasks. Salting also gives each side of the join its own shuffle. Adaptive query execution
(AQE) needs that to split any remaining skewed partitions: it cannot do so if one side was just
grouped by the join key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import estimate_task_count
from sqlinlay.functions.text import built_once
from sqlinlay.sources.scratch import materialize_and_measure

LOOKUP_SALT_BUCKETS = 8
ROWS_PER_BLOCK = 256

# Maximum number of hot keys for which the table of block counts is broadcast.
BROADCAST_KEYS = 50_000

# Column holding a 64-bit mask of the salt values used by a group's rows.
SALT_MASK_COLUMN = "_salts"
GROUP_SALT_BUCKETS = 64


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    by: str,
    ways: int = LOOKUP_SALT_BUCKETS,
) -> DataFrame:
    """Join ``df`` to a lookup table replicated once per salt. Keep ``ways`` low for large tables."""
    return _join_by_salt(
        df, _replicate_per_salt(lookup_df, ways), on, how, _salt(by, ways)
    )


def salted_lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], *, by: str
) -> DataFrame:
    """Inner-join ``df`` to a table that is too large to replicate once per salt.

    Each table row is replicated only for the salts its key has in ``df``. ``df`` is read twice.
    """
    matched_df = aggregate_with_salts(df, on, by=by).join(table, list(on))
    return _join_by_salt(
        df,
        _replicate_per_used_salt(matched_df),
        on,
        "inner",
        _salt(by, GROUP_SALT_BUCKETS),
    )


def skewed_block_join(
    left: DataFrame, right: DataFrame, key: str, *, by: tuple[str, str]
) -> DataFrame:
    """Inner-join two DataFrames whose join key may be skewed on either or both sides.

    A non-skewed key is one unit of work, as in any join. The rows of a hot key are hashed into
    blocks by the two ``by`` columns, and each pair of blocks is one unit. Each side is therefore
    replicated only once per block of the other. Both are read twice, first for their keys only.
    """
    hot_keys_df, metrics = materialize_and_measure(
        find_hot_keys(left, right, key), n_keys=F.count("*")
    )
    # AQE would coalesce these partitions based on their small input, ignoring their output size.
    n_tasks = max(estimate_task_count(left), estimate_task_count(right))
    if not metrics["n_keys"]:
        return left.repartition(n_tasks, key).join(right.repartition(n_tasks, key), key)

    def partition_by_cell(df: DataFrame, side: int) -> DataFrame:
        grid = F.coalesce("_grid", F.lit([1, 1]))

        def build_cell_key(other_block: Column) -> Column:
            blocks = {
                side: F.pmod(F.xxhash64(by[side]), grid[side]),
                1 - side: other_block,
            }
            return F.concat_ws("/", blocks[0], blocks[1], key)

        df = df.dropna(subset=key)
        if metrics["n_keys"] <= BROADCAST_KEYS:
            df = df.join(F.broadcast(hot_keys_df), key, "left")
        else:
            df = salted_join(df, hot_keys_df, [key], "left", by=by[side])
        cell_keys = F.explode(
            F.transform(F.sequence(F.lit(0), grid[1 - side] - 1), build_cell_key)
        )
        return (
            df.withColumn("_cell", cell_keys)
            .drop("_grid")
            .repartition(n_tasks, "_cell")
        )

    return (
        partition_by_cell(left, 0)
        .join(partition_by_cell(right, 1).drop(key), "_cell")
        .drop("_cell")
    )


def find_hot_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return keys with over ``ROWS_PER_BLOCK**2`` row pairs, with block counts per side in ``_grid``."""
    keys_df = left.select(key, F.lit(0).alias("_side")).union(
        right.select(key, F.lit(1))
    )
    row_counts = [F.count_if(F.col("_side") == side) for side in (0, 1)]
    is_hot = row_counts[0].cast("double") * row_counts[1] > ROWS_PER_BLOCK**2
    grid = F.when(
        is_hot, F.array(*(F.ceil(count / ROWS_PER_BLOCK) for count in row_counts))
    )
    return keys_df.groupBy(key).agg(grid.alias("_grid")).dropna()


def salted_semi_join(df: DataFrame, groups_df: DataFrame, *, by: str) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``groups_df`` on all of its columns."""
    return salted_join(df, groups_df, groups_df.columns, "left_semi", by=by).select(
        df.columns
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *, by: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window that would run each group in one task.

    ``df`` is read twice, and rows with a null key get null values.
    """
    return join_salted_groups(
        df, aggregate_with_salts(df, keys, by=by, **aggregates), keys, by=by
    )


def aggregate_with_salts(
    df: DataFrame, keys: Sequence[str], *, by: str, **aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys``, adding the :data:`SALT_MASK_COLUMN` for :func:`join_salted_groups`."""
    salt_mask = F.bit_or(
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), _salt(by, GROUP_SALT_BUCKETS)
        )
    )
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return df.groupBy(*keys).agg(salt_mask.alias(SALT_MASK_COLUMN), *agg_exprs)


def join_salted_groups(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], *, by: str
) -> DataFrame:
    """Left-join rows to their groups, replicating each group only for the salts its rows use."""
    return _join_by_salt(
        df,
        _replicate_per_used_salt(groups_df),
        keys,
        "left",
        _salt(by, GROUP_SALT_BUCKETS),
    )


def get_last_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's last row by ``order`` (nulls first), using map-side partial aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "last.*").select(df.columns)


@built_once
def _salt(by: str, ways: int) -> Column:
    return F.pmod(F.xxhash64(by), F.lit(ways)).cast("int")


def _replicate_per_salt(table: DataFrame, ways: int) -> DataFrame:
    """Replicate the table once per salt.

    Uses unpivot because Spark counts those copies when deciding what to broadcast. With explode it
    would estimate the size of a single copy and then collect all of them on the driver.
    """
    salts = [F.lit(salt).alias(f"_salt{salt}") for salt in range(ways)]
    return table.unpivot(table.columns, salts, "_copy", "_salt").drop("_copy")


def _replicate_per_used_salt(groups_df: DataFrame) -> DataFrame:
    replicated_df = groups_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {GROUP_SALT_BUCKETS - 1}))")
    )
    return replicated_df.filter(F.bit_get(SALT_MASK_COLUMN, "_salt") == 1).drop(
        SALT_MASK_COLUMN
    )


def _join_by_salt(
    df: DataFrame, replicated_df: DataFrame, on: Sequence[str], how: str, salt: Column
) -> DataFrame:
    return (
        df.withColumn("_salt", salt)
        .join(replicated_df, [*on, "_salt"], how)
        .drop("_salt")
    )
