"""Deduplication helpers that select one row per key.

These use aggregates rather than ranking windows, so partial aggregation before the shuffle prevents
skew even for a key with billions of rows. They also work on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

# Order by event time, not arrival time. The event ID is a deterministic tie-breaker.
EVENT_ORDER = ("event_timestamp", "event_id")


def _ordering_struct(
    order_by: Sequence[str], columns: Sequence[str], where: Column | None = None
) -> Column:
    row_struct = struct(*dict.fromkeys([*order_by, *columns]))
    return row_struct if where is None else when(where, row_struct)


def earliest_event(*columns: str, where: Column | None = None) -> Column:
    """Aggregate to a struct of the earliest matching event's time, ID and ``columns``, or null."""
    return F.min(_ordering_struct(EVENT_ORDER, columns, where))


def latest_event(*columns: str, where: Column | None = None) -> Column:
    """Aggregate to a struct of the latest matching event's time, ID and ``columns``, or null."""
    return F.max(_ordering_struct(EVENT_ORDER, columns, where))


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``."""
    value_cols = [name for name in df.columns if name not in key]
    deduped_df = df.groupBy(*key).agg(
        F.min(_ordering_struct(order_by, value_cols)).alias("picked")
    )
    return deduped_df.select(
        *(name if name in key else f"picked.{name}" for name in df.columns)
    )


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key according to ``order_by``."""
    value_cols = [name for name in df.columns if name not in key]
    deduped_df = df.groupBy(*key).agg(
        F.max(_ordering_struct(order_by, value_cols)).alias("picked")
    )
    return deduped_df.select(
        *(name if name in key else f"picked.{name}" for name in df.columns)
    )
