"""Streaming jobs for the collections team: bill-to-payment matching and arrears episodes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from policylake import codes
from policylake.concurrency import run_concurrently
from policylake.events import PREMIUM
from policylake.functions.insurance import is_lapse_risk, is_event_type
from policylake.functions.utc import add_days, time_bucket
from policylake.operators.skew import salted_join
from policylake.plans.premiums.instalments import INSTALMENT_KEY
from policylake.sources.dataset import Dataset
from policylake.sources.folders import cached
from policylake.streaming.feeds import read_event_stream
from policylake.streaming.maintained import MaterializedTable

# A payment matches a bill if it falls within this many days before or after it, respectively.
PAID_EARLY_DAYS, PAID_LATE_DAYS = 10, 60
EPISODE_GAP_DAYS = 30


def due_paid_matches(
    due_df: DataFrame, paid_df: DataFrame, more_bills: bool = False
) -> DataFrame:
    """Join each bill in ``due_df`` to all of its matching payments in ``paid_df``.

    The join key includes a time bucket, so a bill is compared only with payments close in time.
    To spread a skewed instalment across tasks, payments are salted, or bills if ``more_bills``.
    """
    bucket_days = PAID_EARLY_DAYS + PAID_LATE_DAYS
    bills = (
        due_df.filter(is_event_type(codes.PREMIUM_DUE))
        .select(
            *INSTALMENT_KEY,
            col("event_id").alias("due_event_id"),
            col("amount").alias("billed"),
            add_days("event_timestamp", -PAID_EARLY_DAYS).alias("opens"),
            add_days("event_timestamp", PAID_LATE_DAYS).alias("closes"),
        )
        .withColumn("span", time_bucket(bucket_days, "opens"))
        .withColumn("span", expr("explode(array(span, span + 1))"))
    )
    payments = paid_df.filter(is_event_type(codes.PREMIUM_PAID)).select(
        *INSTALMENT_KEY,
        time_bucket(bucket_days).alias("span"),
        col("event_id").alias("paid_event_id"),
        col("amount").alias("paid"),
        col("event_timestamp").alias("paid_at"),
    )
    join_sides = (bills, payments) if more_bills else (payments, bills)
    return (
        salted_join(*join_sides, [*INSTALMENT_KEY, "span"])
        .filter("paid_at BETWEEN opens AND closes")
        .select("due_event_id", "paid_event_id", *INSTALMENT_KEY, "billed", "paid")
    )


class DuePaidMatches(MaterializedTable):
    """Matched bill and payment pairs, each added by the batch in which its second event arrives.

    Bills and payments are kept in a state table bucketed by instalment, so a batch reads only the
    state of its own instalments.
    """

    schema = (
        "due_event_id string, paid_event_id string, policy_number string, due_date date,"
        " billed bigint, paid bigint"
    )
    key = ("due_event_id", "paid_event_id")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._events = self._own_table(
            "events",
            "policy_number string, due_date date, event_id string, event_type string,"
            " event_timestamp timestamp, amount bigint",
            key=(*INSTALMENT_KEY, "event_id"),
            bucket_by=INSTALMENT_KEY,
        )

    def changes(self, premiums: DataFrame) -> DataFrame:
        is_matchable = (
            is_event_type(codes.PREMIUM_DUE, codes.PREMIUM_PAID)
            & col("due_date").isNotNull()
        )
        return premiums.filter(is_matchable).select(
            *INSTALMENT_KEY, "event_id", "event_type", "event_timestamp", "amount"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            self._events.read(batch_id, batch_df.select(*INSTALMENT_KEY).distinct())
        ) as state_df:
            new_bill_matches = due_paid_matches(
                batch_df, state_df.unionByName(batch_df)
            )
            matches = new_bill_matches.union(
                due_paid_matches(state_df, batch_df, more_bills=True)
            )
            writes = [
                partial(self.table.upsert, matches, batch_id),
                partial(self._events.upsert, batch_df, batch_id),
            ]
            run_concurrently(self.spark, writes)


def merge_episodes(pieces: DataFrame) -> DataFrame:
    """Merge each customer's partial episodes that are at most ``EPISODE_GAP_DAYS`` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy("started_at")
    merge_cutoff = F.max(add_days("ended_at", EPISODE_GAP_DAYS)).over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn("after_gap", col("started_at") > merge_cutoff)
        .withColumn("episode", count_if("after_gap").over(customer_window))
        .transform(_aggregate_episodes)
    )


def _aggregate_episodes(pieces: DataFrame) -> DataFrame:
    return (
        pieces.groupBy("customer_id", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            F.max("worst_days_overdue").alias("worst_days_overdue"),
            is_lapse_risk(F.max("worst_days_overdue")).alias("lapse_risk"),
        )
        .drop("episode")
    )


class ArrearsEpisodes(MaterializedTable):
    """Each customer's overdue events, sessionised into episodes at gaps of more than 30 days.

    Session windows would need a watermark and would sort all of a customer's events in one task.
    Instead, the events in each 30-day bucket, which must share an episode, are pre-aggregated into
    a single row, and those rows are merged with the customer's existing episodes.
    """

    schema = (
        "customer_id string, started_at timestamp, ended_at timestamp, events bigint,"
        " worst_days_overdue int, lapse_risk boolean"
    )
    key = ("customer_id", "started_at")
    bucket_by = ("customer_id",)

    def changes(self, premiums: DataFrame) -> DataFrame:
        return premiums.filter("days_overdue > 0").select(
            "customer_id",
            time_bucket(EPISODE_GAP_DAYS).alias("episode"),
            col("event_timestamp").alias("started_at"),
            col("event_timestamp").alias("ended_at"),
            lit(1).alias("events"),
            col("days_overdue").alias("worst_days_overdue"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.table.read(
            before=batch_id, matching=batch_df.select("customer_id").distinct()
        )
        episodes = merge_episodes(
            _aggregate_episodes(batch_df).unionByName(existing_df)
        )
        self.table.upsert(episodes, batch_id, replacing=existing_df)


def run_stream_due_paid_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streaming premium bills to their payments, regardless of arrival order."""
    return DuePaidMatches.built_from(
        read_event_stream(Dataset(spark, data_dir), PREMIUM)
    )


def run_stream_arrears_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's arrears episodes from a stream, one per collections case."""
    return ArrearsEpisodes.built_from(
        read_event_stream(Dataset(spark, data_dir), PREMIUM)
    )
