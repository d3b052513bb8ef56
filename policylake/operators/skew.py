"""Hot key detection and skew-tolerant joins.

Detection uses a bounded random sample, which affects only partitioning and never the results.
"""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

# Session config key for the minimum number of rows per slice of a hot key.
MIN_SLICE_ROWS = "spark.policylake.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 250
# Skip sampling for tables with fewer rows than this, unless MIN_SLICE_ROWS is set.
_SMALL_TABLE_ROWS = 20_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16
MAX_SLICES = 16_384
MAX_LOOKUP_ROWS = 100_000

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class HotKeys:
    """Keys that exceed one task's share of a table, and the boundaries at which to slice them.

    ``cuts`` is a sorted JSON array of at most about ``MAX_SLICES`` boundaries. Each boundary is a
    key hash followed by values of the ``order`` columns. Hashes depend on the data type, so keys
    are always cast to ``key_types`` before hashing.
    """

    key: tuple[str, ...]
    key_types: tuple[str, ...]
    order: tuple[str, ...] = ()
    cuts: str = "[]"
    cuts_type: ArrayType | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order_by: Sequence[str] = (),
        row_count: int | None = None,
    ) -> "HotKeys":
        """Detect hot keys by sampling ``df``, which should be cheap to scan (e.g. a filtered table)."""
        no_hot_keys = cls(
            tuple(key), _resolve_common_key_types(key, df), tuple(order_by)
        )
        conf = df.sparkSession.conf
        row_count = df.count() if row_count is None else row_count
        min_slice_rows = conf.get(MIN_SLICE_ROWS, None)
        num_slices = min(
            row_count // int(min_slice_rows or _DEFAULT_MIN_SLICE_ROWS),
            int(conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_PARTITION,
            MAX_SLICES,
        )
        if num_slices < 2 or (row_count < _SMALL_TABLE_ROWS and not min_slice_rows):
            return no_hot_keys
        # Draw ``step`` samples per slice and sort them. Every ``step``-th sample becomes a boundary
        # if the preceding ``step`` samples share its key, meaning the key spans multiple slices.
        step = min(_SAMPLES_PER_SLICE, row_count // num_slices)
        boundaries_df = (
            df.select(no_hot_keys._position().alias("position"))
            .sample(num_slices * step / row_count, seed=0)
            .selectExpr("sort_array(collect_list(position)) AS probes")
            .selectExpr(
                f"filter(probes, (probe, i) -> i % {step} = 0"
                f" AND get(probes, i - {step}).key_hash = probe.key_hash) AS cuts"
            )
        )
        boundaries_json = boundaries_df.select(
            to_json("cuts", _MICROSECOND_TIMESTAMP_OPTIONS)
        ).first()[0]
        return replace(
            no_hot_keys,
            cuts=boundaries_json,
            cuts_type=boundaries_df.schema["cuts"].dataType,
        )

    def __bool__(self) -> bool:
        return self.cuts != "[]"

    def is_hot(self) -> Column:
        hashes = ", ".join(f"{key_hash}L" for key_hash in self._cuts_per_key())
        return expr(f"{self._key_hash()} IN ({hashes})")

    def slice_number(self) -> Column:
        """Return the slice index, increasing with ``order`` within a hot key; -1 for other keys."""
        # A single constant-folded literal is much cheaper to plan than one branch per boundary.
        boundaries = from_json(
            lit(self.cuts), self.cuts_type, _MICROSECOND_TIMESTAMP_OPTIONS
        )
        position = self._position()
        strides = [
            1 << bit
            for bit in reversed(range(self._cuts_per_key().total().bit_length()))
        ]

        def bisect(index: Column, stride: Column) -> Column:
            can_advance = get(boundaries, index + stride - 1) <= position
            return when(can_advance, index + stride).otherwise(index)

        return when(self.is_hot(), aggregate(lit(strides), lit(0), bisect)).otherwise(
            -1
        )

    def join(
        self, left_df: DataFrame, right_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run an inner, left, semi or anti join, salting the hot keys of ``left_df``."""
        if not self:
            return left_df.join(right_df, list(self.key), how)
        common_types = _resolve_common_key_types(self.key, left_df, right_df)
        if common_types != self.key_types:
            widened_keys = (
                col(name).cast(dtype) for name, dtype in zip(self.key, common_types)
            )
            return HotKeys.of(left_df.select(*widened_keys), self.key).join(
                left_df, right_df, how
            )
        num_salts = max(self._cuts_per_key().values()) + 1
        # Use a hash rather than a random salt so that task retries route each row the same way.
        # Including the partition ID spreads out exact duplicates.
        row_hash = F.hash(*left_df.columns, spark_partition_id())
        row_salt = when(self.is_hot(), pmod(row_hash, num_salts)).otherwise(0)
        all_salts = sequence(lit(0), when(self.is_hot(), num_salts - 1).otherwise(0))
        return (
            left_df.withColumn("salt", row_salt)
            .join(
                right_df.withColumn("salt", explode(all_salts)),
                [*self.key, "salt"],
                how,
            )
            .drop("salt")
        )

    def _key_hash(self) -> str:
        cast_exprs = (
            f"CAST(`{name}` AS {dtype})"
            for name, dtype in zip(self.key, self.key_types)
        )
        return f"xxhash64({', '.join(cast_exprs)})"

    def _position(self) -> Column:
        return struct(expr(self._key_hash()).alias("key_hash"), *self.order)

    def _cuts_per_key(self) -> Counter:
        return Counter(boundary["key_hash"] for boundary in json.loads(self.cuts))


def _resolve_common_key_types(key: Sequence[str], *dfs: DataFrame) -> tuple[str, ...]:
    keys_df = reduce(
        lambda left, right: left.union(right), (df.select(*key) for df in dfs)
    )
    return tuple(dtype for _, dtype in keys_df.dtypes)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Count a narrow lookup table and add a broadcast hint if it is within ``MAX_LOOKUP_ROWS``."""
    return broadcast(lookup_df) if lookup_df.count() <= MAX_LOOKUP_ROWS else lookup_df


def salted_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``left_df`` to a ``right_df`` with few rows per key, using salting.

    Adaptive query execution cannot split a skewed join when the other side is an aggregate on the
    join key, which is the usual case in this library.
    """
    return HotKeys.of(left_df, key).join(left_df, right_df, how)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_LOOKUP_ROWS,
) -> DataFrame:
    """Count ``lookup_df`` and use a broadcast join up to ``max_rows``, otherwise a salted join."""
    if lookup_df.count() <= max_rows:
        return df.join(broadcast(lookup_df), list(key), how)
    return salted_join(df, lookup_df, key, how)
