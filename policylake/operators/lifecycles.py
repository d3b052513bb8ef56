"""Policy and claim lifecycle milestones shared across reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lead, lit

from policylake import codes
from policylake.functions.insurance import is_active, is_event_type
from policylake.operators.keyed import (
    EVENT_ORDER,
    earliest_event,
    first_per_key,
    last_per_key,
)
from policylake.operators.skew import broadcast_if_small, salted_join


def _select_event_columns(
    events: DataFrame, key: str, columns: tuple[str, ...]
) -> DataFrame:
    return events.select(*dict.fromkeys([key, *EVENT_ORDER, *columns]))


def get_current_policies(policies: DataFrame, *columns: str) -> DataFrame:
    """Return each policy's latest event, with its timestamp, ID, type and ``columns``."""
    events = _select_event_columns(policies, "policy_number", ("event_type", *columns))
    return last_per_key(events, ["policy_number"], EVENT_ORDER)


def get_active_policies(policies: DataFrame, *columns: str) -> DataFrame:
    """Return the latest event of each policy that is currently in force.

    The filter must follow deduplication, or terminated policies would appear active.
    """
    return get_current_policies(policies, *columns).filter(is_active())


def get_period_end_states(
    policies: DataFrame, period: Column, *columns: str
) -> DataFrame:
    """Return the latest event per policy and ``period``, omitting periods without events.

    Each policy has at most one row per period, which keeps downstream window partitions small.
    """
    events = _select_event_columns(policies, "policy_number", ("event_type", *columns))
    events_with_period = events.withColumn("period", period)
    return last_per_key(events_with_period, ["policy_number", "period"], EVENT_ORDER)


def get_portfolio_movements(
    policies: DataFrame, step: Column, num_steps: int, *columns: str
) -> DataFrame:
    """Emit each active state with ``sign`` 1 at the ``step`` it starts and -1 when superseded.

    ``step`` is a day or month index from 0 to ``num_steps - 1``; earlier events are clamped to 0.
    A running sum of these movements gives the portfolio at every step without exploding each
    policy into one row per step.
    """
    period_end_states = get_period_end_states(
        policies.filter(step < num_steps), greatest(step, lit(0)), *columns
    )
    next_period = lead("period").over(
        Window.partitionBy("policy_number").orderBy("period")
    )
    return (
        period_end_states.withColumn("superseded", next_period)
        .filter(is_active())
        .selectExpr(*columns, "stack(2, period, 1, superseded, -1) AS (step, sign)")
        .filter("step IS NOT NULL")
    )


def get_first_issue_events(policies: DataFrame, *columns: str) -> DataFrame:
    """Return each policy's earliest issue event, with its timestamp, ID and ``columns``."""
    issue_events = _select_event_columns(
        policies.filter(is_event_type(codes.POLICY_ISSUED)), "policy_number", columns
    )
    return first_per_key(issue_events, ["policy_number"], EVENT_ORDER)


def get_first_active_periods(policies: DataFrame, *columns: str) -> DataFrame:
    """Return each issued policy's ``issued_at``, ``columns`` at issue, and first ``ended_at``."""
    first_issues = get_first_issue_events(policies, *columns).withColumnRenamed(
        "event_timestamp", "issued_at"
    )
    issue_times = (
        policies.filter(is_event_type(codes.POLICY_ISSUED))
        .groupBy("policy_number")
        .agg(F.min("event_timestamp").alias("issued_at"))
    )
    terminations = policies.filter(~is_active()).select("policy_number", *EVENT_ORDER)
    first_terminations = (
        salted_join(terminations, issue_times, ["policy_number"])
        .filter("event_timestamp >= issued_at")
        .groupBy("policy_number")
        .agg(F.min("event_timestamp").alias("ended_at"))
    )
    return first_issues.drop("event_id").join(
        first_terminations, "policy_number", "left"
    )


def submissions(claims: DataFrame, *columns: str) -> DataFrame:
    """Return each claim's earliest submission event, with its timestamp, ID and ``columns``."""
    submission_events = _select_event_columns(
        claims.filter(is_event_type(codes.CLAIM_SUBMITTED)), "claim_id", columns
    )
    return first_per_key(submission_events, ["claim_id"], EVENT_ORDER)


def get_claim_milestones(claims: DataFrame, *columns: str) -> DataFrame:
    """Return the first ``submission`` (with ``columns``) and ``decision`` per submitted claim."""
    is_submission = is_event_type(codes.CLAIM_SUBMITTED)
    return (
        claims.filter(is_event_type(codes.CLAIM_SUBMITTED, *codes.CLAIM_DECISIONS))
        .groupBy("claim_id")
        .agg(
            earliest_event(*columns, where=is_submission).alias("submission"),
            earliest_event("event_type", "days_to_process", where=~is_submission).alias(
                "decision"
            ),
        )
        .filter("submission IS NOT NULL")
    )


def with_product_type(
    df: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``product_type``, including for discontinued products."""
    product_types = broadcast_if_small(products.select("product_code", "product_type"))
    return df.join(product_types, "product_code", how)
