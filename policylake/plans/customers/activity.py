"""Customer activity across policy, claim and premium events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from policylake import codes
from policylake.functions.insurance import is_event_type
from policylake.operators.ordered import (
    previous_non_null,
    running_count,
    running_sum,
    with_window_measures,
)
from policylake.plans.dashboards.reports import get_customer_count_increments
from policylake.sources.dataset import Dataset

_EVENT_COLUMNS = ("event_id", "customer_id", "event_type", "event_timestamp")


def customer_timeline(
    policies: DataFrame, claims: DataFrame, premiums: DataFrame
) -> DataFrame:
    """Number each customer's events and add a running balance of premiums paid minus claims paid."""

    def project_events(events: DataFrame, source: str, cash_flow: Column) -> DataFrame:
        return events.select(
            lit(source).alias("source"), *_EVENT_COLUMNS, cash_flow.alias("cash")
        )

    outflow = when(is_event_type(codes.CLAIM_PAID), -col("approved_amount")).otherwise(
        0
    )
    inflow = when(is_event_type(codes.PREMIUM_PAID), col("amount")).otherwise(0)
    events = (
        project_events(claims, "claim", outflow)
        .union(project_events(policies, "policy", lit(0)))
        .union(project_events(premiums, "premium", inflow))
    )
    return with_window_measures(
        events,
        ["customer_id"],
        ["event_timestamp", "source", "event_id"],
        seq_no=running_count(),
        balance=running_sum(col("cash")),
        previous_at=previous_non_null(col("event_timestamp")),
    ).select("source", *_EVENT_COLUMNS, "seq_no", "cash", "balance", "previous_at")


def compute_customer_claim_lapse_counts(
    claims: DataFrame, premiums: DataFrame
) -> DataFrame:
    """Count submissions and lapse-risk events for each customer with a claim or premium event."""
    return (
        get_customer_count_increments(claims, premiums)
        .groupBy("customer_id")
        .agg(*(F.sum(name).alias(name) for name in ("claim_count", "lapse_risk_count")))
    )


def run_customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's event timeline with sequence numbers and a running cash balance."""
    dataset = Dataset(spark, data_dir)
    return customer_timeline(dataset.policies(), dataset.claims(), dataset.premiums())


def run_customer_claim_lapse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims and lapse-risk events per customer, with or without an active policy."""
    dataset = Dataset(spark, data_dir)
    return compute_customer_claim_lapse_counts(dataset.claims(), dataset.premiums())
