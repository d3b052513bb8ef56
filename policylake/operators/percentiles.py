"""Exact percentiles for groups of any size; Spark's ``percentile`` buffers a group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, percentile_approx

from policylake.operators.ordered import (
    aggregate_over_key,
    running_sum,
    with_sliced_window_measures,
)
from policylake.operators.skew import HotKeys


def compute_distribution(
    df: DataFrame, key: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return a frequency table with one row per key and distinct value, plus any ``extra_aggs``.

    ``frequency`` is the value's row count, ``at_or_below`` is the inclusive cumulative count within
    the key, and ``population`` is the key's total row count.
    """
    frequencies = df.groupBy(*key, value_col).agg(
        count("*").alias("frequency"), *extra_aggs
    )
    return with_sliced_window_measures(
        frequencies,
        HotKeys.of(df, key, [value_col]),
        at_or_below=running_sum(col("frequency")),
        population=aggregate_over_key(F.sum, col("frequency")),
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``compute_distribution`` output to the value at rank ceil(n * percent / 100)."""
    return expr(
        f"min(IF(at_or_below * 100 >= population * {percent}, {value_col}, NULL))"
    )


def quantile_bucket(df: DataFrame, value: Column, num_buckets: int) -> Column:
    """Return the approximate quantile bucket of ``value``, from 0 to ``num_buckets - 1``."""
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    (bounds,) = df.agg(percentile_approx(value, quantiles, 100)).first()
    return sum(((value > bound).cast("int") for bound in bounds or ()), lit(0))
