"""Claim screening: coverage checks, duplicate and outlier detection, and audit sampling."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, log, sha2, when

from policylake import codes
from policylake.functions.insurance import is_active, is_event_type
from policylake.functions.utc import MICROS_PER_DAY, time_bucket, utc_month
from policylake.operators.keyed import EVENT_ORDER
from policylake.operators.lifecycles import submissions
from policylake.operators.ordered import (
    as_of_join,
    aggregate_over_key,
    running_count,
    with_window_measures,
)
from policylake.operators.percentiles import compute_distribution, percentile
from policylake.operators.skew import broadcast_if_small, salted_join
from policylake.sources.dataset import Dataset
from policylake.sources.folders import staged


def claim_cover_check(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Check each submission event for coverage against the policy state as of that event."""
    submitted = claims.filter(is_event_type(codes.CLAIM_SUBMITTED)).select(
        "policy_number", *EVENT_ORDER, "claim_id", "customer_id", "claim_amount"
    )
    state_columns = ["event_type", "customer_id", "coverage_amount"]
    coverage_status = (
        when(~col("has_history"), "unknown_policy")
        .when(col("state").isNull(), "not_yet_issued")
        .when(~is_active("state.event_type"), "ended")
        .when(expr("claim_amount > state.coverage_amount"), "over_coverage")
        .otherwise("covered")
    )
    return as_of_join(submitted, policies, "policy_number", state_columns).select(
        "event_id",
        "claim_id",
        "policy_number",
        expr("state.event_type AS policy_status"),
        "state.coverage_amount",
        expr("customer_id = state.customer_id AS claimant_is_owner"),
        coverage_status.alias("verdict"),
    )


def duplicate_claim_pairs(
    claims: DataFrame, within_days: int = 30, within_percent: int = 5
) -> DataFrame:
    """Find pairs of claims with the same policy and type and a similar time and amount.

    Claims are bucketed into a grid by time and log amount, with cells sized to the tolerances.
    Only claims in the same or adjacent cells are compared, so the cost scales with the number of
    matching pairs rather than quadratically with the claims per policy.
    """
    submitted = submissions(
        claims, "policy_number", "claim_type", "customer_id", "claim_amount"
    )
    # Add an epsilon so that rounding errors cannot put a matching pair two cells apart.
    band_width = 1e-6 - math.log1p(-within_percent / 100)
    bucketed_claims = staged(
        submitted.filter("claim_amount > 0").select(
            "policy_number",
            "claim_type",
            time_bucket(within_days).alias("span"),
            floor(log("claim_amount") / band_width).alias("band"),
            expr(
                "struct(claim_id, customer_id, claim_amount AS amount,"
                " unix_micros(event_timestamp) AS micros) AS claim"
            ),
        )
    )
    # Probe each claim's own cell and four of its eight neighbours. Symmetry covers the other four.
    probes = bucketed_claims.selectExpr(
        "*", "stack(5, 0, 0, 0, 1, 1, -1, 1, 0, 1, 1) AS (span_step, band_step)"
    ).selectExpr(
        "policy_number",
        "claim_type",
        "span + span_step AS span",
        "band + band_step AS band",
        "span_step = 0 AND band_step = 0 AS same_cell",
        "claim AS other",
    )
    return (
        salted_join(
            bucketed_claims, probes, ["policy_number", "claim_type", "span", "band"]
        )
        .filter("NOT same_cell OR claim.claim_id < other.claim_id")
        .filter(f"abs(claim.micros - other.micros) <= {within_days * MICROS_PER_DAY}")
        .filter(
            f"100BD * abs(claim.amount - other.amount)"
            f" <= {within_percent}BD * greatest(claim.amount, other.amount)"
        )
        .selectExpr(
            "least(claim.claim_id, other.claim_id) AS claim_a",
            "greatest(claim.claim_id, other.claim_id) AS claim_b",
            "policy_number",
            "claim.customer_id = other.customer_id AS same_claimant",
            "abs(claim.amount - other.amount) AS amount_gap",
            "abs(claim.micros - other.micros) div 1000000 AS gap_seconds",
        )
    )


def claim_amount_outliers(claims: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find claims whose amount exceeds ``Q3 + iqr_multiplier * IQR`` for their claim type."""
    submitted = staged(
        submissions(claims, "claim_type", "claim_amount").drop(*EVENT_ORDER)
    )
    quartiles = (
        compute_distribution(submitted, ["claim_type"], "claim_amount")
        .groupBy("claim_type")
        .agg(
            percentile("claim_amount", 25).alias("q1"),
            percentile("claim_amount", 75).alias("q3"),
        )
        .withColumn("fence", expr(f"q3 + {iqr_multiplier}BD * (1BD * q3 - q1)"))
    )
    return (
        submitted.join(broadcast_if_small(staged(quartiles)), "claim_type")
        .filter("claim_amount > fence")
        .selectExpr(
            "claim_id",
            "claim_type",
            "claim_amount",
            "q1",
            "q3",
            "bigint(claim_amount - fence) AS excess",
        )
    )


def sample_claims_for_audit(
    claims: DataFrame, sampling_interval: int = 20
) -> DataFrame:
    """Return a sample of payments stratified by month and claim type, with sampling weights.

    One in ``sampling_interval`` payments is selected per stratum, rounded up. Payments are ranked
    by the SHA-256 hash of their event ID, so an auditor can reproduce the sample.
    """
    payments = claims.filter(is_event_type(codes.CLAIM_PAID)).select(
        "event_id",
        "claim_id",
        "approved_amount",
        utc_month().alias("report_month"),
        "claim_type",
        sha2("event_id", 256).alias("lot"),
    )
    ranked = with_window_measures(
        payments,
        ["report_month", "claim_type"],
        ["lot"],
        place=running_count(),
        stratum_size=aggregate_over_key(F.sum, lit(1)),
    )
    sample_size = expr(
        f"(stratum_size + {sampling_interval - 1}) div {sampling_interval}"
    )
    return (
        ranked.filter(col("place") <= sample_size)
        .withColumn("weight", col("stratum_size") / sample_size)
        .drop("lot", "place")
    )


def run_claim_cover_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each claim was covered by its policy at submission time."""
    dataset = Dataset(spark, data_dir)
    return claim_cover_check(dataset.claims(), dataset.policies())


def run_duplicate_claim_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate claims for the same loss."""
    return duplicate_claim_pairs(Dataset(spark, data_dir).claims())


def run_claim_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims with unusually large amounts for their type."""
    return claim_amount_outliers(Dataset(spark, data_dir).claims())


def run_claim_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of claim payments, stratified by month and claim type."""
    return sample_claims_for_audit(Dataset(spark, data_dir).claims())
