"""Skew-tolerant window functions.

A standard window sorts all rows of a key in one task. Here, hot keys are range-partitioned into
slices by their sort columns. The window runs within each slice, and a one-row summary per slice
propagates sums and adjacent values across slice boundaries. All other keys use a standard window
in the same single shuffle.
"""

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from policylake.operators.skew import HotKeys


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into steps so that it can be evaluated per slice.

    ``within`` evaluates the function over one slice. ``summarise`` aggregates a slice, given the
    sort key. ``carry`` uses a window over a key's slice summaries to compute the value each slice
    needs from the others. ``merge`` combines that carried value with a row's slice-local result.
    """

    within: Callable[[WindowSpec], Column]
    summarise: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def running_sum(value: Column) -> WindowMeasure:
    """Compute the cumulative sum of a non-null ``value``, including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        summarise=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, -1)
        ),
        merge=lambda local, carried: local + coalesce(carried, lit(0)),
    )


def running_count() -> WindowMeasure:
    """Compute the 1-based row number within each key as a 64-bit integer."""
    return running_sum(lit(1))


def previous_non_null(value: Column) -> WindowMeasure:
    """Get the last non-null value before the current row."""
    return WindowMeasure(
        within=lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
        summarise=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda summary, window: last(summary, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
        merge=coalesce,
    )


def next_value(value: Column) -> WindowMeasure:
    """Get the next row's ``value``, which must not be null."""
    return WindowMeasure(
        within=lambda window: lead(value).over(window),
        summarise=lambda sort_key: min_by(value, sort_key),
        carry=lambda summary, window: lead(summary).over(window),
        merge=coalesce,
    )


def aggregate_over_key(
    agg_func: Callable[[Column], Column], value: Column
) -> WindowMeasure:
    """Apply ``F.sum``, ``F.min`` or ``F.max`` to ``value`` over all rows of each key."""
    return WindowMeasure(
        within=lambda window: agg_func(value).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        summarise=lambda sort_key: agg_func(value),
        carry=lambda summary, window: agg_func(summary).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        merge=lambda local, carried: coalesce(carried, local),
    )


def with_window_measures(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column for each measure, partitioning by ``key`` and sorting by ``order_by``."""
    hot_keys = HotKeys.of(df, key, order_by)
    return with_sliced_window_measures(df, hot_keys, **measures).select(
        *df.columns, *measures
    )


def with_sliced_window_measures(
    df: DataFrame, hot_keys: HotKeys, **measures: WindowMeasure
) -> DataFrame:
    """Like ``with_window_measures``, but with precomputed ``hot_keys``.

    The hot keys may be sampled from a DataFrame that is cheaper to scan. The result retains the
    slice number column, so another call with the same ``hot_keys`` needs no shuffle.
    """
    key, order_by = hot_keys.key, hot_keys.order
    if not hot_keys:
        key_window = Window.partitionBy(*key).orderBy(*order_by)
        return df.withColumns(
            {name: m.within(key_window) for name, m in measures.items()}
        )

    slice_col = f"slice_{zlib.crc32(hot_keys.cuts.encode())}"
    if slice_col not in df.columns:
        df = df.withColumn(slice_col, hot_keys.slice_number())
    # Use a struct as a null-safe join key; joining on the key columns would not match nulls.
    slice_id = struct(*key, slice_col)
    summary_window = Window.partitionBy(*key).orderBy(slice_col)
    carry_df = (
        df.filter(hot_keys.is_hot())
        .groupBy(*key, slice_col)
        .agg(
            *(
                m.summarise(struct(*order_by)).alias(name)
                for name, m in measures.items()
            )
        )
        .withColumns(
            {name: m.carry(col(name), summary_window) for name, m in measures.items()}
        )
        .select(slice_id.alias("slice_id"), struct(*measures).alias("carried"))
    )
    slice_window = Window.partitionBy(*key, slice_col).orderBy(*order_by)
    return (
        df.withColumns({name: m.within(slice_window) for name, m in measures.items()})
        .withColumn("slice_id", slice_id)
        # Safe to broadcast: at most two rows per slice boundary, and the number of boundaries is
        # capped regardless of input size.
        .join(broadcast(carry_df), "slice_id", "left")
        .withColumns(
            {
                name: m.merge(col(name), col(f"carried.{name}"))
                for name, m in measures.items()
            }
        )
        .drop("slice_id", "carried")
    )


def as_of_join(
    events: DataFrame, history: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Join each event to its key's point-in-time ``state``.

    ``state`` is a struct of ``columns`` from the latest history event at or before the event, or
    null. ``has_history`` indicates whether the key has history at any time. Both sides are unioned
    and processed in one ordered window, which avoids joining each event to its key's full history.
    """
    order_by = ["event_timestamp", "is_event", "event_id"]

    def prepare_for_union(df: DataFrame, is_event: bool, payload: Column) -> DataFrame:
        return df.withColumn("is_event", lit(is_event)).select(key, *order_by, payload)

    event_cols = [name for name in events.columns if name not in (key, *order_by)]
    unioned_df = prepare_for_union(
        history, False, struct(*columns).alias("offered")
    ).unionByName(
        prepare_for_union(events, True, struct(*event_cols).alias("own")),
        allowMissingColumns=True,
    )
    windowed_df = with_window_measures(
        unioned_df,
        [key],
        order_by,
        state=previous_non_null(col("offered")),
        has_history=aggregate_over_key(F.max, ~col("is_event")),
    )
    return windowed_df.filter("is_event").select(
        key, "event_timestamp", "event_id", "own.*", "state", "has_history"
    )
