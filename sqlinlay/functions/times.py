"""Helpers for UTC timestamps stored as TIMESTAMP_NTZ, independent of session and system time zones."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(dt: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal. Naive datetimes are treated as UTC."""
    naive_utc = dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt
    return F.lit(naive_utc.isoformat()).cast("timestamp_ntz")


def period_index(time_col: str, period: timedelta) -> Column:
    """Return the index of the period containing each timestamp. ``period`` must be whole seconds."""
    elapsed = F.col(time_col) - timestamp_literal(datetime.min)
    return F.floor(elapsed.cast("long") / int(period.total_seconds()))
