"""Base class for tables that are incrementally maintained by a streaming query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from policylake.sources.folders import work_folder
from policylake.sources.tables import UpsertTable
from policylake.streaming.runtime import start_foreach_batch


class MaterializedTable:
    """A stored table with one version per micro-batch.

    The table and the streaming checkpoint share one directory. Batch ids serve as version numbers,
    so neither is usable without the other.
    """

    schema: str
    key: Sequence[str]
    bucket_by: Sequence[str] | None = None
    snapshot_every = 32

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.table = self._own_table("table", self.schema, self.key, self.bucket_by)

    def _own_table(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        bucket_by: Sequence[str] | None = None,
    ) -> UpsertTable:
        path = f"{self.folder}/{name}"
        return UpsertTable(
            self.spark, path, schema, key, bucket_by, self.snapshot_every
        )

    def changes(self, *streams: DataFrame) -> DataFrame:
        """Return the change stream whose micro-batches are passed to ``apply``."""
        raise NotImplementedError

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Overrides must read other tables only as of this batch."""
        self.table.upsert(batch_df, batch_id)

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Counting commits the streaming state even if ``apply`` skips a batch that is already
            # written, and tells the optimiser whether the batch is small enough to broadcast.
            batch_df.count()
            self.apply(batch_df, batch_id)

        # Coalesce to hide an aggregate's sort order, which prevents Spark 4.1 from caching a batch.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        changes = self.changes(*streams).coalesce(num_partitions)
        return start_foreach_batch(
            changes, write_batch, f"{self.folder}/progress", interval
        )

    def read(self) -> DataFrame:
        return self.table.read()

    @classmethod
    def built_from(cls, *streams: DataFrame) -> DataFrame:
        """Run the streams to completion into a new table in the work folder and return its rows."""
        spark = streams[0].sparkSession
        table = cls(spark, work_folder(spark, "maintained"))
        table.start(*streams).awaitTermination()
        return table.read()
