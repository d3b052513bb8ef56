"""Commissions that agents must repay because the policy ended in its first year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, when

from policylake import codes
from policylake.events import EVENT_TYPES, POLICY
from policylake.functions.insurance import is_active, is_event_type
from policylake.functions.utc import add_days
from policylake.operators.keyed import latest_event
from policylake.operators.skew import salted_join
from policylake.plans.ingestion.commissions import COMMISSION, COMMISSION_BOOKED
from policylake.plans.ingestion.ingest import new_store
from policylake.sources.dataset import Dataset
from policylake.sources.folders import work_folder
from policylake.streaming.feeds import stage_batches, topic_order_bucket
from policylake.streaming.ingest import BOUNDED_RETRY_POLICY, ingest_continuously


def compute_commission_clawbacks(
    commissions: DataFrame, policies: DataFrame, days: int = 365
) -> DataFrame:
    """Total each agent's commissions, net of those on policies ended within ``days`` of issue."""
    issue_time = when(is_event_type(codes.POLICY_ISSUED), col("event_timestamp"))
    early_terminations = (
        policies.groupBy("policy_number")
        .agg(
            latest_event("event_type").alias("last"),
            F.min(issue_time).alias("issued_at"),
        )
        .filter(~is_active("last.event_type"))
        .filter(col("last.event_timestamp") < add_days("issued_at", days))
        .selectExpr("policy_number", "policy_number AS early")
    )
    booked_commissions = commissions.filter(is_event_type(COMMISSION_BOOKED)).select(
        "agent_id", "policy_number", "commission_amount"
    )
    return (
        salted_join(booked_commissions, early_terminations, ["policy_number"], "left")
        .groupBy("agent_id")
        .agg(
            count("*").alias("commissions"),
            F.sum("commission_amount").alias("booked_amount"),
            count_distinct("early").alias("clawback_policies"),
            expr("sum(IF(early IS NULL, 0, commission_amount)) AS clawback_amount"),
        )
        .withColumn("net_amount", expr("booked_amount - clawback_amount"))
    )


def run_stream_commission_clawbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream commissions alongside the other topics and return the clawbacks per agent."""
    dataset = Dataset(spark, data_dir)
    checkpoint_dir = work_folder(spark, "progress")
    store = new_store(spark, [*EVENT_TYPES, COMMISSION])
    messages = dataset.messages()
    store.import_events(POLICY, dataset.policies())
    for source in stage_batches(messages, topic_order_bucket(messages)):
        ingest_continuously(
            spark,
            source,
            store.root,
            checkpoint_dir,
            event_types=store.event_types,
            retry=BOUNDED_RETRY_POLICY,
        ).awaitTermination()
    return compute_commission_clawbacks(store.events(COMMISSION), store.policies())
