"""Product loss ratios and claim frequency rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, try_divide, year

from policylake import codes
from policylake.functions.insurance import is_event_type
from policylake.functions.utc import (
    MICROS_PER_DAY,
    micros_between,
    utc_midnight_literal,
    utc_date,
)
from policylake.models.poisson import with_fitted_rate
from policylake.operators.lifecycles import (
    get_current_policies,
    get_first_active_periods,
    with_product_type,
)
from policylake.operators.skew import salted_join
from policylake.periods import LAST_THREE_YEARS, Period
from policylake.sources.dataset import Dataset
from policylake.sources.folders import staged

_RATING_FACTORS = ("product_type", "channel")


def product_loss_ratio(
    policies: DataFrame, claims: DataFrame, premiums: DataFrame
) -> DataFrame:
    """Divide claims paid by premiums collected, per year and each policy's current product."""
    premium_payments = premiums.filter(is_event_type(codes.PREMIUM_PAID)).selectExpr(
        "policy_number",
        "event_timestamp",
        "amount AS premiums_collected",
        "0L AS claims_paid",
    )
    claim_payments = claims.filter(is_event_type(codes.CLAIM_PAID)).selectExpr(
        "policy_number", "event_timestamp", "0L", "approved_amount"
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("premiums_collected", "claims_paid")
    ]
    return (
        premium_payments.union(claim_payments)
        .groupBy("policy_number", year(utc_date()).alias("report_year"))
        .agg(*sum_exprs)
        .join(get_current_policies(policies, "product_code"), "policy_number", "left")
        .groupBy("report_year", "product_code")
        .agg(*sum_exprs)
        .withColumn("paid_loss_ratio", try_divide("claims_paid", "premiums_collected"))
    )


def rating_cells(
    policies: DataFrame,
    claims: DataFrame,
    products: DataFrame,
    period: Period = LAST_THREE_YEARS,
) -> DataFrame:
    """Aggregate exposure years and claims submitted in force, by product type and channel at issue."""
    active_periods = get_first_active_periods(
        policies, "product_code", "channel"
    ).filter(period.holds("issued_at") & col("channel").isNotNull())
    exposures = staged(
        with_product_type(active_periods, products)
        .withColumn("ended_at", least("ended_at", utc_midnight_literal(period.end)))
        .drop("product_code")
    )
    submitted = claims.filter(is_event_type(codes.CLAIM_SUBMITTED) & period.holds())
    in_force_claims = salted_join(
        submitted.select("policy_number", "event_timestamp"),
        exposures,
        ["policy_number"],
    ).filter("event_timestamp >= issued_at AND event_timestamp < ended_at")
    # Sum microseconds for an exact, order-independent total. Cast to decimal to avoid overflow.
    micros = micros_between("issued_at", "ended_at").cast("decimal(19,0)")
    return (
        exposures.select(
            *_RATING_FACTORS, micros.alias("micros"), lit(0).alias("claims")
        )
        .union(in_force_claims.selectExpr(*_RATING_FACTORS, "0", "1"))
        .groupBy(*_RATING_FACTORS)
        .agg(
            expr(f"double(sum(micros)) / {365 * MICROS_PER_DAY} AS exposure_years"),
            F.sum("claims").alias("claims"),
        )
        .filter("exposure_years > 0")
    )


def run_product_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the paid loss ratio by year and product."""
    dataset = Dataset(spark, data_dir)
    return product_loss_ratio(dataset.policies(), dataset.claims(), dataset.premiums())


def run_claim_frequency_rating(
    spark: SparkSession, data_dir: str, period: Period = LAST_THREE_YEARS
) -> DataFrame:
    """Fit annual claim frequency with multiplicative product type and channel factors for pricing."""
    dataset = Dataset(spark, data_dir)
    cells = rating_cells(
        dataset.policies(), dataset.claims(), dataset.products(), period
    )
    return with_fitted_rate(
        cells, _RATING_FACTORS, "claims", "exposure_years", "fitted_frequency"
    )
