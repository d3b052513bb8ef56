"""Key index for a journal table, stored separately so that appends never scan existing data.

The index consists of segments. Each batch writes its keys as a new segment and merges in small
segments once several accumulate, so the segment count grows logarithmically with table history.
Large segments are partitioned by hash bucket and have a Bloom filter. A lookup reads only the
buckets of keys that pass the filter, then checks them for exact matches.

Broadcasts are collected on the driver, which all writers in an application share. The keys of a
large batch therefore stay on the executors and are matched to stored keys with a shuffle join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, pmod

from policylake.operators import bloom, overlap
from policylake.sources.folders import exists

KEYS_PER_BUCKET = 250_000
_MAX_BUCKETS = 65_536
_SEGMENTS_PER_MERGE = 4
# For large batches, shuffle without pre-filtering up to this ratio of stored keys to batch keys.
_MAX_SHUFFLED_PER_KEY = 16

# Maps each segment's folder to the key count it was sized for.
Segments = Mapping[str, int]


def _get_bucket_count(size: int) -> int:
    return min(size // KEYS_PER_BUCKET + 1, _MAX_BUCKETS)


@dataclass(frozen=True)
class BatchKeys:
    """The key columns of a batch of ``count`` rows."""

    keys: DataFrame
    count: int

    def stored_in(self, segments: Segments) -> DataFrame:
        """Return candidate keys from ``segments``: a superset of those that match the batch."""
        folders = [
            path
            for segment in segments.items()
            for path in self._worth_reading(*segment)
        ]
        stored = self._read(folders) if folders else self.keys.limit(0)
        if (
            self._is_large
            and sum(segments.values()) <= _MAX_SHUFFLED_PER_KEY * self.count
        ):
            return stored.hint("merge")
        candidates = overlap.find_candidate_keys(
            self.keys, self.count, stored, self.keys.columns
        )
        # Keys are unique within a segment, so the batch size bounds the matches per segment.
        can_broadcast = self.count * len(segments) <= overlap.MAX_BROADCAST_KEYS
        return broadcast(candidates) if can_broadcast else candidates

    def to_take_in(self, segments: Segments) -> Segments:
        """Select the small segments to merge into this batch's segment."""
        to_merge, merged_size = {}, self.count
        for folder in sorted(segments, key=segments.get):
            if segments[folder] <= 2 * merged_size:
                to_merge[folder] = segments[folder]
                merged_size += segments[folder]
        return to_merge if len(to_merge) >= _SEGMENTS_PER_MERGE else {}

    def write_segment(self, folder: str, to_merge: Segments) -> int:
        """Write the keys of the batch and of ``to_merge`` as one segment and return its size."""
        size = self.count + sum(to_merge.values())
        keys = self.keys
        if to_merge:
            keys = keys.union(self._read([f"{segment}/ids" for segment in to_merge]))
        if _get_bucket_count(size) == 1:
            keys.distinct().coalesce(1).write.parquet(f"{folder}/ids")
        else:
            bucketed = keys.distinct().withColumn("bucket", self._bucket(size))
            bucketed.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
                f"{folder}/ids"
            )
            segment_keys = self._read([f"{folder}/ids"])
            bloom.build_filter(segment_keys, keys.columns, size).write.parquet(
                f"{folder}/filter"
            )
        return size

    @property
    def _is_large(self) -> bool:
        return self.count > overlap.MAX_BROADCAST_KEYS

    def _bucket(self, size: int) -> Column:
        return pmod(F.hash(*self.keys.columns), _get_bucket_count(size))

    def _worth_reading(self, folder: str, size: int) -> list[str]:
        # With enough keys, Bloom filter false positives alone would select most of the buckets.
        if _get_bucket_count(
            size
        ) == 1 or self.count > bloom.KEYS_PER_FALSE_POSITIVE * _get_bucket_count(size):
            return [f"{folder}/ids"]
        spark = self.keys.sparkSession
        key = self.keys.columns
        probes = self.keys.withColumn(
            "block", bloom.block_index(key, bloom.get_block_count(size))
        )
        bloom_filter = spark.read.schema(bloom.FILTER_SCHEMA).parquet(
            f"{folder}/filter"
        )
        probes = probes.distinct() if self._is_large else broadcast(probes)
        candidates = bloom_filter.join(probes, "block").filter(
            bloom.block_might_contain(key)
        )
        (buckets,) = candidates.agg(collect_set(self._bucket(size))).first()
        folders = (f"{folder}/ids/bucket={bucket}" for bucket in buckets)
        return [path for path in folders if exists(spark, path)]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        reader = self.keys.sparkSession.read.schema(self.keys.schema)
        return reader.option("recursiveFileLookup", True).parquet(*folders)
