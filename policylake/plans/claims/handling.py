"""Claim processing analytics, from submission through decision and payment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    expr,
    greatest,
    lit,
    when,
)

from policylake import codes
from policylake.functions.insurance import is_event_type, loss_ratio
from policylake.functions.text import normalize_code
from policylake.functions.utc import utc_date
from policylake.operators.keyed import earliest_event, latest_event
from policylake.operators.levels import compute_running_totals
from policylake.operators.lifecycles import get_claim_milestones
from policylake.operators.skew import salted_join
from policylake.periods import LAST_THREE_YEARS, Period
from policylake.sources.dataset import Dataset


def claim_loss_ratios(claims: DataFrame) -> DataFrame:
    """Compute the loss ratio of each claim event, using the same logic as ingestion."""
    ratio = loss_ratio(col("approved_amount"), col("claim_amount"))
    return claims.select(
        "event_id",
        "claim_id",
        "claim_amount",
        "approved_amount",
        ratio.alias("loss_ratio"),
    )


def claim_lifecycle(claims: DataFrame) -> DataFrame:
    """Return one row per claim with its amount, first decision, current status and total paid."""
    submitted_at = when(is_event_type(codes.CLAIM_SUBMITTED), col("event_timestamp"))
    paid_amount = when(
        is_event_type(codes.CLAIM_PAID), col("approved_amount")
    ).otherwise(0)
    per_claim = claims.groupBy("claim_id").agg(
        earliest_event("policy_number", "claim_type", "claim_amount").alias("opening"),
        latest_event("event_type")["event_type"].alias("current_status"),
        count("*").alias("events"),
        F.min(submitted_at).alias("submitted_at"),
        earliest_event("event_type", where=is_event_type(*codes.CLAIM_DECISIONS)).alias(
            "decided"
        ),
        F.sum(paid_amount).alias("paid_amount"),
    )
    days_to_decision = datediff(
        utc_date("decided.event_timestamp"), utc_date("submitted_at")
    )
    return per_claim.withColumn("days_to_decision", days_to_decision).selectExpr(
        "claim_id",
        "opening.policy_number",
        "opening.claim_type",
        "opening.claim_amount",
        "current_status",
        "events",
        "submitted_at",
        "decided.event_type AS decision",
        "decided.event_timestamp AS decided_at",
        "days_to_decision",
        "paid_amount",
    )


def claim_payment_exceptions(claims: DataFrame) -> DataFrame:
    """Find claims with payments not supported by the latest decision, and the unapproved amount.

    ``finding`` is the first match among 'never_decided', 'rejected', 'overpaid' and
    'paid_before_approval'.
    """
    is_payment = is_event_type(codes.CLAIM_PAID)
    is_approval = is_event_type(codes.CLAIM_APPROVED)
    decision = latest_event(
        "event_type", "approved_amount", where=is_event_type(*codes.CLAIM_DECISIONS)
    )
    paid_claims = (
        claims.filter(is_event_type(codes.CLAIM_PAID, *codes.CLAIM_DECISIONS))
        .groupBy("claim_id")
        .agg(
            decision.alias("decision"),
            F.sum(when(is_payment, col("approved_amount"))).alias("paid"),
            F.min(when(is_payment, col("event_timestamp"))).alias("first_paid_at"),
            F.min(when(is_approval, col("event_timestamp"))).alias("first_approved_at"),
        )
        .filter("paid IS NOT NULL")
    )
    is_currently_approved = col("decision.event_type") == codes.CLAIM_APPROVED
    approved_amount = when(
        is_currently_approved, col("decision.approved_amount")
    ).otherwise(0)
    finding = (
        when(col("decision").isNull(), "never_decided")
        .when(~is_currently_approved, "rejected")
        .when(col("paid") > approved_amount, "overpaid")
        .when(col("first_paid_at") < col("first_approved_at"), "paid_before_approval")
    )
    return paid_claims.select(
        "claim_id",
        finding.alias("finding"),
        approved_amount.alias("approved"),
        "paid",
        greatest(col("paid") - approved_amount, lit(0)).alias("unbacked"),
        "first_paid_at",
    ).filter("finding IS NOT NULL")


def compute_open_claim_backlog(
    claims: DataFrame, period: Period = LAST_THREE_YEARS
) -> DataFrame:
    """Compute the daily backlog of undecided claims by claim type.

    Metrics are running totals of the deltas emitted when a claim opens, becomes overdue and closes.
    """
    start = lit(period.start)
    decision_day = datediff(utc_date("decision.event_timestamp"), start)
    open_intervals = get_claim_milestones(claims, "claim_type", "claim_amount").select(
        "submission.claim_type",
        "submission.claim_amount",
        datediff(utc_date("submission.event_timestamp"), start).alias("opens"),
        coalesce(decision_day, lit(period.days)).alias("closes"),
    )
    deltas = open_intervals.filter("opens < closes").selectExpr(
        "claim_type",
        f"""stack(3, opens, 1, claim_amount, 0,
                     least(opens + {codes.DECISION_DAYS + 1}, closes), 0, 0L, 1,
                     closes, -1, -claim_amount, -1)
            AS (step, open_claims, open_amount, over_30_days)""",
    )
    metrics = ["open_claims", "open_amount", "over_30_days"]
    return (
        compute_running_totals(deltas, ["claim_type"], metrics, period.days)
        .filter("open_claims > 0")
        .select(
            date_add(start, col("step")).alias("report_date"), "claim_type", *metrics
        )
    )


def rejection_reason_mix(claims: DataFrame) -> DataFrame:
    """Aggregate rejections by claim type and reason, counting those later overturned by approval."""
    reason = coalesce(normalize_code(col("rejection_reason")), lit(""))
    reason_group = (
        when(reason.isin(*codes.REJECTION_REASONS), reason)
        .when(reason == "", "MISSING")
        .otherwise("OTHER")
    )
    rejections = claims.filter(is_event_type(codes.CLAIM_REJECTED)).select(
        "claim_id",
        "event_id",
        "event_timestamp",
        "claim_type",
        "claim_amount",
        reason_group.alias("reason_group"),
    )
    approvals = (
        claims.filter(is_event_type(codes.CLAIM_APPROVED))
        .groupBy("claim_id")
        .agg(F.max("event_timestamp").alias("last_approved_at"))
    )
    reason_totals = (
        salted_join(rejections, approvals, ["claim_id"], "left")
        .groupBy("claim_type", "reason_group")
        .agg(
            count("*").alias("rejections"),
            F.sum("claim_amount").alias("rejected_amount"),
            expr("count_if(last_approved_at > event_timestamp) AS overturned"),
        )
    )
    claim_type_total = F.sum("rejections").over(Window.partitionBy("claim_type"))
    return reason_totals.withColumn("share", col("rejections") / claim_type_total)


def run_claim_loss_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the claim history and compute each event's loss ratio."""
    return claim_loss_ratios(Dataset(spark, data_dir).claims())


def run_claim_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per claim with its decision, payout and time to decision."""
    return claim_lifecycle(Dataset(spark, data_dir).claims())


def run_claim_payment_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims paid without approval, before approval or above the approved amount."""
    return claim_payment_exceptions(Dataset(spark, data_dir).claims())


def run_open_claim_backlog(
    spark: SparkSession, data_dir: str, period: Period = LAST_THREE_YEARS
) -> DataFrame:
    """Compute the daily backlog of undecided claims by type."""
    return compute_open_claim_backlog(Dataset(spark, data_dir).claims(), period)


def run_rejection_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report claim rejection reasons and how often each is overturned."""
    return rejection_reason_mix(Dataset(spark, data_dir).claims())
