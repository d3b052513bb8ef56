"""An append-only Parquet table with atomic batch commits, unique keys and concurrent writers.

    batch=7/origin=added/<folder>/     appended rows
    batch=7/_keys/                     a key index segment
    batch=8/origin=merged/<folder>/    rows rewritten by compaction
    batch=8/_replaced/folders.txt      manifest of replaced folders
    batch=8/_state.json                highest serial, index segments and latest manifest path

Writers use optimistic concurrency control. A batch is staged in a hidden folder and committed by
renaming it to the next batch ID, so readers never see a partial batch. Only one writer can commit
a given ID. The others check that commit for key conflicts and restage their batch if they find any.
No locks are held, so a failed writer cannot block the others. The file system must support atomic
folder renames, as HDFS and local disks do.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from policylake.concurrency import run_concurrently
from policylake.operators.keyed import first_per_key
from policylake.sources.folders import (
    Draft,
    exists,
    get_file_sizes,
    make_folder,
    read_file,
    write_file,
)
from policylake.sources.key_index import BatchKeys, Segments
from policylake.sources.tables import empty_table

TARGET_FILE_BYTES = 128 << 20

_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 2_000_000
_DATA_FOLDER_PATTERN = r"/(batch=\d+/origin=\w+(/[^/]+)?)/[^/]+$"


@dataclass(frozen=True)
class _TableState:
    """Table metadata as of a batch. Paths are relative to the table root."""

    batch: int = -1
    last_serial: int = 0
    segments: dict[str, int] = field(default_factory=dict)
    replaced_list: str | None = None


def is_journal(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/batch=0/_state.json")


@dataclass(frozen=True)
class JournalTable:
    """An append-only table of immutable rows, deduplicated on ``key`` if one is given.

    Data is partitioned by ``folder_by``, and each file is sorted by ``sort_by`` to enable data
    skipping. If the input lacks the ``serial`` column, rows are assigned serials greater than all
    existing ones. A batch consumes at most its row count times its task count in serials.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    folder_by: str | None = None
    sort_by: Sequence[str] = ()
    serial: str | None = None

    def create(self) -> None:
        make_folder(self.spark, self.path)

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1. IDs are contiguous, allowing an exponential search."""
        latest, step = -1, 1
        while step:
            if exists(self.spark, f"{self.path}/batch={latest + step}"):
                latest, step = latest + step, 2 * step
            else:
                step //= 2
        return latest

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of the latest committed batch."""
        state = self._state()
        df = self._scan([self.path] * (state.batch >= 0)).filter(
            col("batch") <= state.batch
        )
        if replaced := self._replaced(state):
            folder = regexp_extract("_metadata.file_path", _DATA_FOLDER_PATTERN, 1)
            df = df.filter(~folder.isin(replaced))
        return df.select(*self._columns)

    def added(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Return rows appended in batches ``first`` to ``last`` inclusive, with their ``batch``."""
        batch_ids = range(first, (self.last_batch() if last is None else last) + 1)
        folders = (
            f"{self.path}/batch={batch_id}/origin=added" for batch_id in batch_ids
        )
        return self._scan([path for path in folders if exists(self.spark, path)]).drop(
            "origin"
        )

    def follow(self, **options: str | int) -> DataFrame:
        """Stream existing and future appends, emitting each row once."""
        self.create()
        reader = self.spark.readStream.schema(self._layout).options(
            basePath=self.path, **options
        )
        return reader.parquet(f"{self.path}/batch=*/origin=added").select(
            *self._columns
        )

    def live_query(self) -> str:
        """Return a SQL query that reads the latest snapshot each time it runs."""
        while self._state().replaced_list is None:
            # SQL can only reference existing paths, so commit an empty data file and manifest.
            dummy_partition = f"/{self.folder_by}=-1" if self.folder_by else ""
            self._replace_folders(
                [], empty_table(self.spark, self.schema), dummy_partition
            )
        partition_cols = ["batch", "origin", *self._folders]
        folder_expr = " || '/' || ".join(
            f"'{name}=' || {name}" for name in partition_cols
        )
        return f"""
            WITH replaced AS (
                SELECT collect_set(value) AS folders, max(bigint(regexp_extract(
                    _metadata.file_path, '([0-9]+)/_replaced/[^/]+$'))) AS last_merge
                FROM text.`{self.path}/batch=*/_replaced/folders.txt`)
            SELECT {", ".join(self._columns)} FROM parquet.`{self.path}`
            WHERE (origin = 'added' OR batch <= (SELECT last_merge FROM replaced))
              AND NOT array_contains((SELECT folders FROM replaced), {folder_expr})"""

    def append_new(
        self,
        df: DataFrame,
        first_by: Sequence[str] | None = None,
        row_count: int | None = None,
    ) -> int | None:
        """Append rows with new keys and return the batch ID, or None if nothing was appended.

        If ``df`` may contain duplicate keys, pass ``first_by`` to keep the first row per key in
        that order. Pass ``row_count`` to avoid recounting the input.
        """
        has_serials = self.serial in df.columns
        max_input_serial = 0
        if has_serials:
            row_count, max_input_serial = df.agg(count("*"), F.max(self.serial)).first()
        if not (row_count := df.count() if row_count is None else row_count):
            return None
        cores = min(
            self.spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
        )
        num_tasks = max(math.ceil(row_count / _MAX_ROWS_PER_TASK), cores)
        num_serials = row_count * num_tasks if self.serial and not has_serials else 0
        keys = BatchKeys(df.select(*self.key), row_count) if self.key else None
        # Hash partitioning produces evenly sized files within each folder.
        if first_by is None:
            df = df.repartition(num_tasks, *self.key)
        else:
            df = first_per_key(df, self.key, first_by)

        state = self._state()
        first_serial = state.last_serial + 1
        reserved = not num_serials
        while True:
            with Draft(self.spark, self.path) as draft:
                segments = self._located(state.segments)
                to_merge = keys.to_take_in(segments) if keys else {}
                new_df = self._without(df, keys, segments).coalesce(num_tasks)
                writes = [partial(self._write, new_df, draft, first_serial, num_tasks)]
                if keys:
                    writes.append(
                        partial(keys.write_segment, f"{draft.path}/_keys", to_merge)
                    )
                *_, segment_size = run_concurrently(self.spark, writes)
                if not exists(self.spark, f"{draft.path}/origin=added/[^_.]*"):
                    return None
                last_serial = max(first_serial + num_serials - 1, max_input_serial)
                while True:
                    next_state = self._after_append(
                        state, last_serial, to_merge, segment_size
                    )
                    if self._publish(draft, next_state):
                        return next_state.batch
                    seen, state = state.segments, self._state()
                    new_segments = {
                        name: n
                        for name, n in state.segments.items()
                        if name not in seen
                    }
                    if not reserved or self._clashes(
                        draft, keys, self._located(new_segments)
                    ):
                        break
            if not reserved:
                first_serial = self._reserve(num_serials)
                reserved = True
            state = self._state()

    def files(self) -> dict[str, int]:
        """Return the size in bytes of each active data file, keyed by path."""
        replaced = set(self._replaced(self._state()))
        return {
            path: size
            for path, size in self._files().items()
            if _folder(path) not in replaced
        }

    def replaced_folders(self) -> list[str]:
        """Return folders replaced by compaction. Only streams and older snapshots read them."""
        return [f"{self.path}/{folder}" for folder in self._replaced(self._state())]

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Merge small files until no two in a ``folder_by`` partition total under half the target.

        Each merge commits as a separate batch, so an interrupted run loses only work in progress.
        """
        while merges := self._merges(target_bytes):
            run_concurrently(self.spark, merges)

    @property
    def _folders(self) -> list[str]:
        return [self.folder_by] if self.folder_by else []

    @property
    def _columns(self) -> list[str]:
        return [name for name in self._layout.names if name not in ("batch", "origin")]

    @cached_property
    def _layout(self) -> StructType:
        """The read schema, with partition columns last to match Spark's column order."""
        fields = StructType.fromDDL(f"{self.schema}, batch bigint, origin string")
        return StructType(
            sorted(fields, key=lambda column: column.name == self.folder_by)
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, self._layout.toDDL())
        return (
            self.spark.read.schema(self._layout)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _state(self) -> _TableState:
        if (batch := self.last_batch()) < 0:
            return _TableState()
        return _TableState(
            **json.loads(
                read_file(self.spark, f"{self.path}/batch={batch}/_state.json")
            )
        )

    def _publish(self, draft: Draft, state: _TableState) -> bool:
        write_file(
            self.spark, f"{draft.path}/_state.json", json.dumps(asdict(state)).encode()
        )
        return draft.publish(f"{self.path}/batch={state.batch}")

    def _located(self, segments: Segments) -> Segments:
        return {f"{self.path}/{folder}": size for folder, size in segments.items()}

    def _without(
        self, df: DataFrame, keys: BatchKeys | None, segments: Segments
    ) -> DataFrame:
        if not segments:
            return df
        return df.join(keys.stored_in(segments), list(self.key), "left_anti")

    def _write(
        self, df: DataFrame, draft: Draft, first_serial: int, num_tasks: int
    ) -> None:
        if self.sort_by:
            df = df.sortWithinPartitions(*self._folders, *self.sort_by)
        if self.serial and self.serial not in df.columns:
            offset = (
                monotonically_increasing_id() % 2**33 * num_tasks + spark_partition_id()
            )
            df = df.withColumn(self.serial, first_serial + offset)
        writer = df.select(*self._columns).write.partitionBy(*self._folders)
        writer.parquet(f"{draft.path}/origin=added")

    def _after_append(
        self, state: _TableState, last_serial: int, merged: Segments, size: int | None
    ) -> _TableState:
        batch = state.batch + 1
        segments = {f"batch={batch}/_keys": size} if size else {}
        segments |= {
            f: n for f, n in state.segments.items() if f"{self.path}/{f}" not in merged
        }
        return _TableState(
            batch, max(state.last_serial, last_serial), segments, state.replaced_list
        )

    def _clashes(
        self, draft: Draft, keys: BatchKeys | None, segments: Segments
    ) -> bool:
        if not segments:
            return False
        draft_keys = self.spark.read.schema(keys.keys.schema).parquet(
            f"{draft.path}/origin=added"
        )
        return not draft_keys.join(
            keys.stored_in(segments), list(self.key), "left_semi"
        ).isEmpty()

    def _reserve(self, num_serials: int) -> int:
        """Reserve serials with an empty batch so concurrent commits need not force a rewrite."""
        with Draft(self.spark, self.path) as draft:
            while True:
                state = self._state()
                last = state.last_serial + num_serials
                if self._publish(
                    draft, replace(state, batch=state.batch + 1, last_serial=last)
                ):
                    return state.last_serial + 1

    def _files(self) -> dict[str, int]:
        partition_glob = "/*=*" * len(self._folders)
        return get_file_sizes(
            self.spark, f"{self.path}/batch=*/origin=*{partition_glob}/*.parquet"
        )

    def _replaced(self, state: _TableState) -> list[str]:
        if state.replaced_list is None:
            return []
        return (
            read_file(self.spark, f"{self.path}/{state.replaced_list}").decode().split()
        )

    def _merges(self, target_bytes: int) -> list[partial]:
        sizes_by_partition = defaultdict(lambda: defaultdict(list))
        for path, size in self.files().items():
            folder, partition = re.search(_DATA_FOLDER_PATTERN, path).groups("")
            sizes_by_partition[partition][folder].append(size)
        merges = []
        for partition, folders in sizes_by_partition.items():
            to_merge = [
                folder
                for folder, sizes in folders.items()
                if 2 * min(sizes) < target_bytes
            ]
            file_sizes = sorted(size for folder in to_merge for size in folders[folder])
            if len(file_sizes) > 1 and 2 * sum(file_sizes[:2]) < target_bytes:
                num_files = min(
                    max(round(sum(file_sizes) / target_bytes), 1), len(file_sizes) - 1
                )
                sort_cols = self.sort_by or self._columns[:1]
                df = self._scan([f"{self.path}/{folder}" for folder in to_merge])
                repartitioned_df = df.repartitionByRange(
                    num_files, *sort_cols, *self.key
                )
                merged_df = repartitioned_df.sortWithinPartitions(*sort_cols)
                merges.append(
                    partial(self._replace_folders, to_merge, merged_df, partition)
                )
        return merges

    def _replace_folders(self, folders: list[str], df: DataFrame, place: str) -> None:
        """Replace ``folders`` with ``df``, unless another writer replaces any of them first."""
        with Draft(self.spark, self.path) as draft:
            output_df = df.select(*self._columns).drop(*self._folders)
            output_df.write.parquet(f"{draft.path}/origin=merged{place}")
            while set(folders).isdisjoint(
                replaced := self._replaced(state := self._state())
            ):
                manifest = {
                    *folders,
                    *set(replaced).intersection(map(_folder, self._files())),
                }
                name, batch = "_replaced/folders.txt", state.batch + 1
                write_file(
                    self.spark,
                    f"{draft.path}/{name}",
                    "\n".join(sorted(manifest)).encode(),
                )
                next_state = replace(
                    state, batch=batch, replaced_list=f"batch={batch}/{name}"
                )
                if self._publish(draft, next_state):
                    return


def _folder(file: str) -> str:
    return re.search(_DATA_FOLDER_PATTERN, file)[1]
