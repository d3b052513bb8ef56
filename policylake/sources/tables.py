"""Single-writer Parquet tables: append-only tables with unique keys, and upsert tables.

Neither modifies a file that is in use, so a failed job can safely be rerun.
"""

import secrets
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count, lit, pmod

from policylake.operators.keyed import first_per_key, last_per_key
from policylake.operators.overlap import MAX_BROADCAST_ROWS, find_candidate_keys
from policylake.operators.skew import salted_join
from policylake.sources.folders import Draft, exists, glob_paths

_NON_HIDDEN_GLOB = "[^_.]*"
_NUM_BUCKETS = 4_096


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def restore_empty_partition_values(
    df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Restore empty strings, which Spark reads back as null, in non-nullable partition columns."""
    string_cols = [
        c for c, dtype in df.dtypes if c in partition_cols and dtype == "string"
    ]
    return df.fillna("", string_cols) if string_cols else df


def _build_append_writer(df: DataFrame) -> DataFrameWriter:
    # With the default attempt id, the commit would also publish pending files left by a crashed
    # writer, duplicating the rows that this write is retrying.
    return df.write.mode("append").options(
        **{
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        }
    )


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with unique keys, readable by any Parquet reader.

    The table is partitioned by the ``folders`` columns. Rows are clustered into files by
    ``cluster_by`` and each file is sorted by ``sort_by``, so readers can skip files using their
    statistics. ``rising`` names a key column: the lookup of existing keys is limited to the
    incoming rows' range of that column.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    folders: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    rising: str | None = None

    def read(self, within: str = "") -> DataFrame:
        """Read the table, or only the partitions that match the glob ``within``."""
        if not self._is_written(within):
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return restore_empty_partition_values(
            reader.parquet(f"{self.path}/{within}"), self.folders
        )

    def append_new(
        self, df: DataFrame, first_by: Sequence[str] | None = None, within: str = ""
    ) -> None:
        """Append the rows whose key is not already in the table.

        If ``df`` can contain duplicate keys, pass ``first_by`` to keep the first row in that order.
        ``within`` limits the lookup to the partitions that can contain these keys.
        """
        existing_df = self.read(within)
        new_df = df if first_by is None else first_per_key(df, self.key, first_by)
        if self._is_written(within):
            range_col = col(self.rising) if self.rising else lit(0)
            row_count, low, high = df.agg(
                count("*"), F.min(range_col), F.max(range_col)
            ).first()
            existing_df = existing_df.filter(range_col.between(low, high))
            existing_keys = find_candidate_keys(df, row_count, existing_df, self.key)
            new_df = new_df.join(existing_keys, list(self.key), "left_anti")
        if self.cluster_by:
            # Rebalancing produces well-sized files and splits groups too large for one task.
            new_df = new_df.hint("rebalance", *self.cluster_by)
        if self.sort_by:
            new_df = new_df.sortWithinPartitions(*self.folders, *self.sort_by)
        _build_append_writer(new_df.select(*existing_df.columns)).partitionBy(
            *self.folders
        ).parquet(self.path)

    def _is_written(self, within: str) -> bool:
        return exists(self.spark, f"{self.path}/{within or _NON_HIDDEN_GLOB}")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per key, stored as numbered versions of changes.

    Writing a version is atomic and idempotent, as micro-batches require. Every
    ``snapshot_every``-th version compacts the versions since the previous compaction, every
    ``snapshot_every``-th compaction does the same one level up, and so on. Readers therefore merge
    few versions, and each row is rewritten only a few times. Compacted versions and the first
    version are clustered by a hash of ``bucket_by`` (the full key by default), so a lookup reads
    only the buckets it needs.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    bucket_by: Sequence[str] | None = None
    snapshot_every: int = 32
    _written: dict[int, Draft] = field(default_factory=dict, init=False, compare=False)

    def versions(self) -> list[int]:
        version_dirs = glob_paths(self.spark, f"{self.path}/version=*")
        return sorted(int(path.rpartition("=")[2]) for path in version_dirs)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as they were just before version ``before``.

        ``matching`` holds the ``bucket_by`` values to look up. It is applied before versions are
        merged, so the rest of the table is neither read nor shuffled.
        """
        versions = self._in_use(before)
        changelog = self._read_versions(versions)
        if versions and matching is not None:
            changelog = self._having(changelog, matching).select(*changelog.columns)
        return self._merged(changelog).filter("live").drop("live", "bucket", "version")

    def read_where(self, condition: Column, before: int | None = None) -> DataFrame:
        """Read the current rows matching ``condition``, merging only keys that ever matched it."""
        candidates = (
            self._read_versions(self._in_use(before))
            .filter(condition)
            .select(*self.key)
        )
        return self.read(before, matching=candidates).filter(condition)

    def upsert(
        self, df: DataFrame, version: int, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, and delete the keys in ``replacing`` that are not in ``df``."""
        if exists(self.spark, version_dir := f"{self.path}/version={version}"):
            return
        changes = df.withColumn("live", lit(True))
        if replacing is not None:
            tombstones = replacing.select(*self.key, lit(False).alias("live"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("bucket", self._bucket())
        start = self._first_held_by(version)
        if start < version:
            active_versions = self._in_use(version)
            self._expire(active_versions)
            prior_changes = self._read_versions(
                [v for v in active_versions if v >= start]
            )
            changes = prior_changes.unionByName(
                changes.withColumn("version", lit(version))
            )
            changes = (
                self._merged(changes)
                .filter(col("live") | lit(start > 0))
                .drop("version")
            )
        if start < version or not version:
            changes = changes.repartitionByRange(
                "bucket", *self.key
            ).sortWithinPartitions("bucket")
        with Draft(self.spark, self.path) as draft:
            changes.write.parquet(draft.path)
            if draft.publish(version_dir):
                self._written[version] = draft

    def _expire(self, active_versions: Sequence[int]) -> None:
        """Delete versions written by this instance that were compacted a full cycle ago."""
        for version in self._written.keys() - set(active_versions):
            self._written.pop(version).delete()

    def _bucket(self) -> Column:
        columns = self.key if self.bucket_by is None else self.bucket_by
        dtypes = dict(empty_table(self.spark, self.schema).dtypes)
        return pmod(
            F.hash(lit(0), *(col(c).cast(dtypes[c]) for c in columns)), _NUM_BUCKETS
        )

    def _having(self, changelog: DataFrame, lookup_keys: DataFrame) -> DataFrame:
        key_count, buckets = lookup_keys.agg(
            count("*"), collect_set(self._bucket())
        ).first()
        if 2 * len(buckets) < _NUM_BUCKETS:
            changelog = changelog.filter(
                f"bucket IN ({', '.join(map(str, buckets or [-1]))})"
            )
        if key_count <= MAX_BROADCAST_ROWS:
            return changelog.join(
                broadcast(lookup_keys), lookup_keys.columns, "left_semi"
            )
        # Salt the join to handle skew: any number of rows can share a partial key.
        return salted_join(changelog, lookup_keys, lookup_keys.columns, "left_semi")

    def _first_held_by(self, version: int) -> int:
        span = 1
        while version and version % (span * self.snapshot_every) == 0:
            span *= self.snapshot_every
        return 0 if version == span > 1 else version - span + 1

    def _in_use(self, before: int | None) -> list[int]:
        active_versions = []
        for version in reversed(self.versions()):
            if before is None or version < before:
                active_versions.append(version)
                before = self._first_held_by(version)
        return active_versions

    def _read_versions(self, versions: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, live boolean, bucket int, version bigint"
        if not versions:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/version={version}" for version in versions)
        )

    def _merged(self, changelog: DataFrame) -> DataFrame:
        return last_per_key(changelog, self.key, ["version", "live"])
