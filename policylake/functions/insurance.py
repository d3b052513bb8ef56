"""Shared insurance metrics and predicates that must be consistent across reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from policylake import codes
from policylake.functions.rounding import scale_and_round_half_even

# Loss ratios are stored with four decimal places; the absolute value must be below 100.
LOSS_RATIO_TYPE = "decimal(6,4)"
_BASIS_POINTS_PER_UNIT = 10_000


def is_event_type(*event_codes: str) -> Column:
    """Check whether ``event_type`` exactly matches one of the given codes."""
    return col("event_type").isin(*event_codes)


def is_active(status_col: str = "event_type") -> Column:
    """Check whether a policy is in force given its latest event. Unknown codes count as active."""
    return ~col(status_col).isin(*codes.POLICY_TERMINATIONS)


def is_lapse_risk(days_overdue: Column) -> Column:
    return days_overdue >= codes.LAPSE_RISK_DAYS


def customer_tier(annual_premium: Column) -> Column:
    tier_cases = [
        when(annual_premium >= threshold, tier) for tier, threshold in codes.TIERS
    ]
    return coalesce(*tier_cases, lit(codes.BASE_TIER))


def loss_ratio_basis_points(approved: Column, claimed: Column) -> Column:
    """Return the loss ratio in integer basis points, which can be summed without rounding error."""
    ratio = try_divide(approved.cast("double"), claimed.cast("double"))
    basis_points = when(
        claimed > 0, scale_and_round_half_even(ratio, _BASIS_POINTS_PER_UNIT)
    ).otherwise(0.0)
    return basis_points.try_cast("int").try_cast("decimal(6,0)").cast("bigint")


def basis_points_to_ratio(basis_points: Column) -> Column:
    return (basis_points * lit(Decimal(1) / _BASIS_POINTS_PER_UNIT)).cast(
        LOSS_RATIO_TYPE
    )


def loss_ratio(approved: Column, claimed: Column) -> Column:
    """Return ``approved / claimed`` to four decimals: 0 unless claimed > 0, null on overflow."""
    return basis_points_to_ratio(loss_ratio_basis_points(approved, claimed))
