"""Refunds of unearned premium on ended policies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from policylake import codes
from policylake.functions.insurance import is_active, is_event_type
from policylake.functions.utc import utc_date
from policylake.operators.keyed import latest_event
from policylake.sources.dataset import Dataset


def premium_refunds_due(policies: DataFrame, premiums: DataFrame) -> DataFrame:
    """Return the refund due on each ended policy whose final-term payments exceed earned premium.

    The final term starts at the latest issue or renewal. The annual premium is earned pro rata by
    day, excluding the end date. All payments due on or after the term start are included.
    """
    is_term_start = is_event_type(codes.POLICY_ISSUED, codes.POLICY_RENEWED)
    ended_policies = (
        policies.groupBy("policy_number")
        .agg(
            latest_event("event_type", "customer_id").alias("last"),
            latest_event("annual_premium", where=is_term_start).alias("term"),
        )
        .filter(~is_active("last.event_type"))
        .select(
            "policy_number",
            "last.customer_id",
            col("last.event_type").alias("end_status"),
            utc_date("term.event_timestamp").alias("term_start"),
            utc_date("last.event_timestamp").alias("ended_on"),
            "term.annual_premium",
        )
    )
    # Pre-aggregate to one row per policy and due date to limit skew in the join.
    instalments = (
        premiums.filter(is_event_type(codes.PREMIUM_PAID))
        .groupBy("policy_number", "due_date")
        .agg(F.sum("amount").alias("paid"))
    )
    earned_expr = (
        "CAST(annual_premium AS DECIMAL(19,0)) * datediff(ended_on, term_start) / 365"
    )
    return (
        ended_policies.join(instalments, "policy_number")
        .filter("due_date >= term_start")
        .groupBy(*ended_policies.columns)
        .agg(F.sum("paid").alias("paid"))
        .withColumn("earned", F.round(expr(earned_expr)))
        .filter("paid > earned")
        .withColumn("earned", col("earned").cast("long"))
        .withColumn("refund_due", expr("paid - earned"))
        .drop("annual_premium")
    )


def run_premium_refunds_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ended policies whose final-term payments exceed the earned premium."""
    dataset = Dataset(spark, data_dir)
    return premium_refunds_due(dataset.policies(), dataset.premiums())
