"""The five standard dashboard reports.

Counts are of events, not policies or claims: a fact sent under two event ids is counted twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from policylake import codes
from policylake.events import CLAIM, POLICY, PREMIUM, EventType
from policylake.functions.insurance import (
    customer_tier,
    is_lapse_risk,
    is_event_type,
    loss_ratio_basis_points,
    basis_points_to_ratio,
)
from policylake.functions.rounding import percentage, divide_half_up
from policylake.functions.utc import utc_day_start, utc_date, utc_month
from policylake.operators.lifecycles import (
    get_active_policies,
    get_current_policies,
    with_product_type,
)
from policylake.sources.dataset import Dataset, union_event_types

POLICY_TERMS = (
    "customer_id",
    "product_code",
    "channel",
    "coverage_amount",
    "annual_premium",
)
HOLDING_COLUMNS = ("customer_id", "coverage_amount", "annual_premium")

# Event type -> (name of the monetary total, qualifying event code, amount column).
_MONETARY_TOTAL_SPECS = {
    POLICY: ("issued_premium", codes.POLICY_ISSUED, "annual_premium"),
    CLAIM: ("claims_paid", codes.CLAIM_PAID, "approved_amount"),
    PREMIUM: ("collected_amount", codes.PREMIUM_PAID, "amount"),
}
MONETARY_TOTAL_NAMES = tuple(
    total_name for total_name, _, _ in _MONETARY_TOTAL_SPECS.values()
)


def get_monetary_entries(history: Dataset) -> DataFrame:
    """Return each event's timestamps, its table's ``total`` name and any ``amount`` it adds."""

    def select_entries(kind: EventType) -> DataFrame:
        total_name, event_code, amount_col = _MONETARY_TOTAL_SPECS[kind]
        return history.events(kind).select(
            "event_timestamp",
            "ingested_at",
            lit(total_name).alias("total"),
            when(is_event_type(event_code), col(amount_col)).alias("amount"),
        )

    return union_event_types(select_entries)


def daily_new_policies(policies: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate issued policies of known products by day, product and channel.

    ``policies`` may be a streaming DataFrame.
    """
    issued = with_product_type(
        policies.filter(is_event_type(codes.POLICY_ISSUED)), products
    )
    return issued.groupBy(
        utc_day_start(utc_date()).alias("report_date"),
        "product_code",
        "product_type",
        "channel",
    ).agg(
        count("*").alias("new_policies"),
        F.sum("coverage_amount").alias("total_coverage"),
        F.sum("annual_premium").alias("total_premium"),
        divide_half_up(F.sum("annual_premium"), count("*"), 20, 0).alias("avg_premium"),
    )


def get_policy_statuses(policies: DataFrame) -> DataFrame:
    """Return the status snapshot, including the id of each policy's latest event.

    ``policies`` may be a streaming DataFrame.
    """
    return get_current_policies(policies, *POLICY_TERMS).selectExpr(
        "policy_number",
        "customer_id",
        "product_code",
        "channel",
        "event_type AS current_status",
        "coverage_amount",
        "annual_premium",
        "event_timestamp AS last_event_at",
        "event_id AS last_event_id",
    )


def policy_status_snapshot(policies: DataFrame) -> DataFrame:
    """Return the state of every policy, active or not, as of its latest event."""
    return get_policy_statuses(policies).drop("last_event_id")


def aggregate_claim_totals(claims: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate counts and sums for the monthly claim report. They are additive across loads."""
    loss_ratio_bps = loss_ratio_basis_points(
        col("approved_amount"), col("claim_amount")
    )
    return (
        claims.withColumn("points", loss_ratio_bps)
        .groupBy(
            utc_day_start(utc_month()).alias("report_month"),
            "claim_type",
            *extra_group_cols,
        )
        .agg(
            count("*").alias("total_claims"),
            count_if(is_event_type(codes.CLAIM_APPROVED)).alias("approved_claims"),
            count_if(is_event_type(codes.CLAIM_REJECTED)).alias("rejected_claims"),
            F.sum("approved_amount").alias("total_paid_amount"),
            F.sum("days_to_process").alias("process_days"),
            expr("count_if(points > 0) AS ratios"),
            expr("sum(IF(points > 0, points, 0)) AS ratio_points"),
        )
    )


def compute_claim_metrics(claim_totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute rates and averages from ``aggregate_claim_totals``, followed by ``extra_cols``."""
    event_count = col("total_claims")
    avg_loss_ratio_bps = divide_half_up(col("ratio_points"), col("ratios"), 6, 0)
    return claim_totals.select(
        "report_month",
        "claim_type",
        "total_claims",
        "approved_claims",
        "rejected_claims",
        percentage(col("approved_claims"), event_count).alias("approval_rate_pct"),
        "total_paid_amount",
        divide_half_up(col("process_days"), event_count, 12, 1).alias(
            "avg_process_days"
        ),
        basis_points_to_ratio(avg_loss_ratio_bps).alias("avg_loss_ratio"),
        *extra_cols,
    )


def monthly_claim_analysis(claims: DataFrame) -> DataFrame:
    """Compute approval rate, payout, processing time and loss ratio by month and claim type.

    The payout sums every event's approved amount, so an approval and its payment both count.
    """
    return compute_claim_metrics(aggregate_claim_totals(claims))


def premium_collection_rate(premiums: DataFrame) -> DataFrame:
    """Aggregate due, paid and overdue premiums by month.

    Payments for earlier months' bills can push the collection rate above 100%.
    """
    due = count_if(is_event_type(codes.PREMIUM_DUE))
    paid = count_if(is_event_type(codes.PREMIUM_PAID))
    return premiums.groupBy(utc_day_start(utc_month()).alias("report_month")).agg(
        due.alias("total_due"),
        paid.alias("total_paid"),
        percentage(paid, due).alias("collection_rate_pct"),
        count_if(is_event_type(codes.PREMIUM_OVERDUE)).alias("overdue_count"),
        count_if(is_lapse_risk(col("days_overdue"))).alias("lapse_risk_count"),
        F.sum(when(is_event_type(codes.PREMIUM_PAID), col("amount"))).alias(
            "collected_amount"
        ),
    )


def get_customer_count_increments(claims: DataFrame, premiums: DataFrame) -> DataFrame:
    """Return each claim or premium event's increments to its customer's claim and risk counts."""
    claim_increment = is_event_type(codes.CLAIM_SUBMITTED).cast("bigint")
    lapse_risk_increment = is_lapse_risk(col("days_overdue")).cast("bigint")
    return (
        claims.select("customer_id", claim_increment, lit(0))
        .union(premiums.select("customer_id", lit(0), lapse_risk_increment))
        .toDF("customer_id", "claim_count", "lapse_risk_count")
    )


def build_customer_overview(customer_rows: DataFrame) -> DataFrame:
    """Aggregate a union of active policies and ``get_customer_count_increments`` by customer.

    Aggregating a union avoids a join.
    """
    return (
        customer_rows.groupBy("customer_id")
        .agg(
            count("policy_number").alias("total_policies"),
            F.sum("coverage_amount").alias("total_coverage"),
            F.sum("annual_premium").alias("total_annual_premium"),
            F.min("event_timestamp").alias("first_policy_date"),
            F.max("event_timestamp").alias("latest_policy_date"),
            expr("coalesce(sum(claim_count), 0) AS claim_count"),
            expr("coalesce(sum(lapse_risk_count), 0) AS lapse_risk_count"),
        )
        .filter("total_policies > 0")
        .withColumn("customer_tier", customer_tier(col("total_annual_premium")))
    )


def customer_360(
    policies: DataFrame, claims: DataFrame, premiums: DataFrame
) -> DataFrame:
    """Return coverage, claims, lapse risk and tier for each customer with an active policy.

    The two dates are the minimum and maximum of the policies' latest event timestamps. The claim
    and lapse-risk counts cover the customer's full history.
    """
    increments = get_customer_count_increments(claims, premiums).filter(
        "claim_count > 0 OR lapse_risk_count > 0"
    )
    active_policies = get_active_policies(policies, *HOLDING_COLUMNS)
    return build_customer_overview(
        active_policies.unionByName(increments, allowMissingColumns=True)
    )
