"""Per-key row counts across several tables, using one partial aggregation and no joins."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL = "total"


def count_rows_by_key(key: str, **tables: DataFrame) -> DataFrame:
    """Return each table's row count for every value of ``key`` found in any of the tables."""
    unioned = _union_all(
        [marks(df, key, **{name: F.lit(True)}) for name, df in tables.items()]
    )
    return unioned.groupBy(key).agg(*_count_columns(unioned, key))


def marks(df: DataFrame, key: str, **conditions: Column) -> DataFrame:
    """Select ``key`` and one boolean flag per named condition, marking the rows to count."""
    return df.select(
        key, *(condition.alias(name) for name, condition in conditions.items())
    )


def count_with_total(key: str, *flagged_dfs: DataFrame) -> DataFrame:
    """Count the flags from :func:`marks` per key and add a totals row, even for empty input.

    The totals row has ``scope`` set to ``total`` and an empty key. On all other rows, ``scope`` is
    the name of the key column.
    """
    seed = (
        flagged_dfs[0]
        .sparkSession.range(1, numPartitions=1)
        .select(F.lit(None).alias(key))
    )
    unioned = _union_all([*flagged_dfs, seed])
    scope = F.when(F.grouping(key) == 1, TOTAL).otherwise(key).alias("scope")
    counts = unioned.rollup(key).agg(scope, *_count_columns(unioned, key))
    return (
        counts.filter(F.col(key).isNotNull() | (F.col("scope") == TOTAL))
        .fillna("", subset=key)
        .select("scope", *unioned.columns)
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _count_columns(df: DataFrame, key: str) -> list[Column]:
    return [F.count_if(name).alias(name) for name in df.columns if name != key]
