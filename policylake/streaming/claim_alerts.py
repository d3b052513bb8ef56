"""Alerts for claims that miss their decision deadline."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from policylake import codes
from policylake.concurrency import run_concurrently
from policylake.events import CLAIM
from policylake.functions.insurance import is_event_type
from policylake.functions.utc import add_days
from policylake.operators.keyed import earliest_event
from policylake.sources.dataset import Dataset
from policylake.streaming.feeds import read_event_stream
from policylake.streaming.maintained import MaterializedTable


class OverdueClaimAlerts(MaterializedTable):
    """Claims whose deadline passed without a decision, as of the latest event time seen.

    A state table tracks every claim without an on-time decision. Each batch re-evaluates the claims
    it updated, which may retract an alert, and the tracked claims whose deadline has just passed
    in event time.
    """

    schema = (
        "claim_id string, claim_type string, submitted_at timestamp, deadline_at timestamp,"
        " decided_at timestamp"
    )
    key = ("claim_id",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._watched = self._own_table("watched", self.schema, self.key)
        self._clock = self._own_table("clock", "micros bigint", key=())

    def changes(self, claims: DataFrame) -> DataFrame:
        decision_time = when(
            is_event_type(*codes.CLAIM_DECISIONS), col("event_timestamp")
        )
        return (
            claims.groupBy("claim_id")
            .agg(
                earliest_event(
                    "claim_type", where=is_event_type(codes.CLAIM_SUBMITTED)
                ).alias("first"),
                F.min(decision_time).alias("decided_at"),
                F.max(unix_micros("event_timestamp")).alias("micros"),
            )
            .select(
                "claim_id",
                "first.claim_type",
                col("first.event_timestamp").alias("submitted_at"),
                add_days("first.event_timestamp", codes.DECISION_DAYS).alias(
                    "deadline_at"
                ),
                "decided_at",
                "micros",
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        clock_df = self._clock.read(before=batch_id).selectExpr(
            "micros", "micros AS earlier"
        )
        current_micros, previous_micros = (
            clock_df.union(batch_df.selectExpr("micros", "NULL"))
            .groupBy()
            .max()
            .first()
        )
        if current_micros is None:
            return
        is_overdue = col("deadline_at") < timestamp_micros(lit(current_micros))
        tracked_df = batch_df.filter(
            "deadline_at IS NOT NULL AND (decided_at > deadline_at) IS NOT FALSE"
        )
        tracked_df = tracked_df.drop("micros")
        alerts = tracked_df.filter(is_overdue)
        if previous_micros is not None:
            is_newly_overdue = is_overdue & (
                col("deadline_at") >= timestamp_micros(lit(previous_micros))
            )
            newly_overdue_df = self._watched.read_where(
                is_newly_overdue, before=batch_id
            )
            alerts = alerts.unionByName(
                newly_overdue_df.join(batch_df, "claim_id", "left_anti")
            )
        writes = [
            partial(self.table.upsert, alerts, batch_id, replacing=batch_df),
            partial(self._watched.upsert, tracked_df, batch_id, replacing=batch_df),
            partial(
                self._clock.upsert,
                self.spark.sql(f"SELECT {current_micros}L AS micros"),
                batch_id,
            ),
        ]
        run_concurrently(self.spark, writes)


def run_stream_overdue_claim_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream claim events and return the active alerts for claims not decided within 30 days."""
    return OverdueClaimAlerts.built_from(
        read_event_stream(Dataset(spark, data_dir), CLAIM)
    )
