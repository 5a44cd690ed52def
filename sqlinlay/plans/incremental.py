"""Helpers that merge a batch into a stored table idempotently and regardless of arrival order.

Only buckets containing the batch's keys are read, so cost scales with the affected buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.lookup import LookupKeys
from sqlinlay.distributed.skew import get_last_row_per_key
from sqlinlay.sources.store import Draft


def upsert_latest(
    draft: Draft,
    table_name: str,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Upsert the latest row per key by ``order_by``, and return the inserted or updated rows."""
    latest = get_last_row_per_key(batch, keys, order_by)
    if draft.has(table_name):
        stored = draft.read(table_name, LookupKeys(batch, *keys)).select(
            *keys, F.struct(*order_by).alias("_stored")
        )
        is_newer = F.col("_stored").isNull() | (F.struct(*order_by) > F.col("_stored"))
        latest = (
            latest.join(stored, list(keys), "left")
            .filter(is_newer)
            .select(batch.columns)
        )
    return draft.upsert(table_name, latest, keys)


def append_new_rows(
    draft: Draft, table_name: str, batch: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate the batch on ``key``, then append and return the rows not already in the table.

    Pass ``by`` to bucket a log by other lookup columns, which must be functionally dependent on
    ``key``.
    """
    new_rows = batch.dropDuplicates([key])
    if draft.has(table_name):
        stored_keys = draft.read(table_name, LookupKeys(batch, key, *by)).select(key)
        new_rows = new_rows.join(stored_keys, key, "left_anti").select(batch.columns)
    return draft.append(table_name, new_rows, by or [key])


def min_value(df: DataFrame, column: Column | str) -> Column:
    """Return a batch's minimum as a scalar subquery, to bound how much history is recomputed."""
    return df.select(F.min(column)).scalar()
