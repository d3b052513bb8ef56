"""Lapse-risk reports: a retention worklist and a backtest of the overdue threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    try_divide,
    unix_micros,
)

from policylake import codes
from policylake.functions.insurance import is_lapse_risk, is_event_type
from policylake.functions.utc import MICROS_PER_DAY, time_bucket
from policylake.operators.lifecycles import get_active_policies
from policylake.plans.premiums.instalments import compute_instalment_lateness
from policylake.sources.dataset import Dataset

THRESHOLDS = (5, 15, codes.LAPSE_RISK_DAYS, 45)


def lapse_risk_worklist(premiums: DataFrame, policies: DataFrame) -> DataFrame:
    """Return active policies with unpaid instalments flagged as a lapse risk."""
    at_risk = (
        compute_instalment_lateness(premiums)
        .filter(is_lapse_risk(col("worst_days_overdue")) & ~col("was_paid"))
        .groupBy("policy_number")
        .agg(
            count("*").alias("instalments_at_risk"),
            F.min("due_date").alias("oldest_due_date"),
            F.max("worst_days_overdue").alias("worst_days_overdue"),
        )
    )
    policy_cols = ("customer_id", "agent_id", "annual_premium")
    active = get_active_policies(policies, *policy_cols).select(
        "policy_number", *policy_cols
    )
    return active.join(at_risk, "policy_number")


def lapse_after_risk_flag(
    premiums: DataFrame,
    policies: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
    within_days: int = 90,
) -> DataFrame:
    """Count the policies that lapse within ``within_days`` of a flag, per overdue threshold.

    To avoid joining flags to lapses, events are grouped into time buckets of ``within_days``. A
    lapse counts as predicted if it follows the first flag in its own bucket or falls within
    ``within_days`` of the last flag before that bucket. Both checks need only the first and last
    flag and lapse timestamps per bucket.
    """
    threshold_col = explode(lit(list(thresholds))).alias("threshold_days")
    key_cols = ("policy_number", threshold_col, time_bucket(within_days).alias("span"))
    ts = unix_micros("event_timestamp")
    flags = (
        premiums.filter(col("days_overdue") >= min(thresholds))
        .select(*key_cols, ts.alias("flag"), "days_overdue")
        .filter("days_overdue >= threshold_days")
    )
    lapses = policies.filter(is_event_type(codes.POLICY_LAPSED)).select(
        *key_cols, ts.alias("lapse")
    )
    buckets = (
        flags.unionByName(lapses, allowMissingColumns=True)
        .groupBy("policy_number", "threshold_days", "span")
        .agg(
            F.min("flag").alias("first_flag"),
            F.max("flag").alias("last_flag"),
            F.min("lapse").alias("first_lapse"),
            F.max("lapse").alias("last_lapse"),
        )
    )
    bucket_window = Window.partitionBy("policy_number", "threshold_days").orderBy(
        "span"
    )
    cutoff = lag("last_flag").over(bucket_window) + within_days * MICROS_PER_DAY
    is_predicted = (col("first_flag") < col("last_lapse")) | (
        col("first_lapse") <= cutoff
    )
    per_policy = (
        buckets.withColumn("foretold", is_predicted)
        .groupBy("policy_number", "threshold_days")
        .agg(
            F.min("first_flag").alias("flag"),
            F.min("first_lapse").alias("lapse"),
            bool_or("foretold").alias("caught"),
        )
    )
    all_thresholds = premiums.sparkSession.range(1).select(threshold_col)
    return (
        per_policy.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold_days")
        .agg(
            count("flag").alias("flagged_policies"),
            count("lapse").alias("lapsed_policies"),
            count_if("caught").alias("caught_policies"),
        )
        .withColumn("hit_rate", try_divide("caught_policies", "flagged_policies"))
        .withColumn("catch_rate", try_divide("caught_policies", "lapsed_policies"))
    )


def run_lapse_risk_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active policies with an unpaid, flagged instalment for the retention team."""
    dataset = Dataset(spark, data_dir)
    return lapse_risk_worklist(dataset.premiums(), dataset.policies())


def run_lapse_after_risk_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well the 30-day lapse-risk threshold and its alternatives predict lapses."""
    dataset = Dataset(spark, data_dir)
    return lapse_after_risk_flag(dataset.premiums(), dataset.policies())
