"""Predict which active policies will lapse in the next six months from their payment history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    date_sub,
    explode,
    expr,
    lit,
    when,
)

from policylake import codes
from policylake.functions.insurance import is_active, is_event_type
from policylake.functions.utc import before, utc_date
from policylake.models import training
from policylake.operators.keyed import latest_event
from policylake.periods import MID_YEAR, month_start
from policylake.sources.dataset import Dataset
from policylake.sources.folders import staged, work_folder

HORIZON_MONTHS = 6
# Approximate grace period before an unpaid instalment causes its policy to lapse.
_UNPAID_DAYS = 65

_FEATURES = {
    "no_history": "int(bills IS NULL)",
    "late_share": "coalesce(late_payments / (payments + 1), 0)",
    "reminders_per_bill": "coalesce(log1p(reminders / (bills + 1)), 0)",
    "worst_overdue": "log1p(greatest(worst_days_overdue, 0))",
    "open_bill": "int(coalesce(open_bills > 0, false))",
    "open_bill_overdue": "IF(open_bills > 0, log1p(greatest(recent_days_overdue, 0)), 0)",
    "bills_ahead": "log1p(bills_ahead)",
    "no_bill_ahead": "int(bills_ahead = 0)",
    "lapsed_before": "int(earlier_lapses > 0)",
    "channel": "latest.channel",
    **{method.lower(): method.lower() for method in codes.PAYMENT_METHODS},
}


def build_policy_snapshots(
    policies: DataFrame, premiums: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Build features and labels for the policies active at the start of each snapshot ``day``.

    Features use only events from before that day. ``lapsed`` marks a lapse within the horizon.
    """

    def explode_snapshot_dates(events: DataFrame) -> DataFrame:
        dated_events = events.withColumn("event_day", utc_date())
        return dated_events.withColumn("day", explode(lit(list(snapshot_dates))))

    is_before_snapshot = expr("event_day < day")
    is_lapse = is_event_type(codes.POLICY_LAPSED)
    active_policies = (
        explode_snapshot_dates(policies)
        .filter(f"event_day < add_months(day, {HORIZON_MONTHS})")
        .groupBy("policy_number", "day")
        .agg(
            latest_event(
                "event_type", "channel", "annual_premium", where=is_before_snapshot
            ).alias("latest"),
            count_if(is_lapse & is_before_snapshot).alias("earlier_lapses"),
            bool_or(is_lapse & ~is_before_snapshot).alias("lapsed"),
        )
        .filter(is_active("latest.event_type"))
    )
    payment_history = _aggregate_payment_history(
        explode_snapshot_dates(premiums.filter(before(max(snapshot_dates)))).filter(
            is_before_snapshot
        )
    )
    # Infer the billing interval from the instalment's share of the annual premium, then count the
    # bills that fall due early enough to cause a lapse within the horizon.
    billing_interval = (
        "least(greatest(365 * try_divide(instalment, latest.annual_premium), 28), 365)"
    )
    risk_window_days = (
        f"datediff(add_months(day, {HORIZON_MONTHS}), last_due_date) - {_UNPAID_DAYS}"
    )
    bills_ahead = expr(
        f"least(greatest(coalesce(floor(({risk_window_days}) / {billing_interval}), 1), 0), 6)"
    )
    return (
        active_policies.join(payment_history, ["policy_number", "day"], "left")
        .withColumn("bills_ahead", bills_ahead)
        .selectExpr(
            "policy_number", "day", "lapsed", *training.to_select_exprs(_FEATURES)
        )
    )


def _aggregate_payment_history(premiums: DataFrame) -> DataFrame:
    is_bill = is_event_type(codes.PREMIUM_DUE)
    is_payment = is_event_type(codes.PREMIUM_PAID)
    is_overdue = col("days_overdue") > 0
    is_recent = col("due_date") >= date_sub("day", _UNPAID_DAYS)
    return premiums.groupBy("policy_number", "day").agg(
        count_if(is_bill).alias("bills"),
        count_if(is_payment).alias("payments"),
        count_if(is_payment & is_overdue).alias("late_payments"),
        count_if(~is_payment & is_overdue).alias("reminders"),
        F.max("days_overdue").alias("worst_days_overdue"),
        (count_if(is_recent & is_bill) - count_if(is_recent & is_payment)).alias(
            "open_bills"
        ),
        F.max(when(is_recent, col("days_overdue"))).alias("recent_days_overdue"),
        F.max("due_date").alias("last_due_date"),
        F.max("amount").alias("instalment"),
        *(
            avg((col("payment_method") == method).cast("int")).alias(method.lower())
            for method in codes.PAYMENT_METHODS
        ),
    )


def predict_lapse(
    policies: DataFrame,
    premiums: DataFrame,
    folder: str,
    cut_off: date = MID_YEAR,
    training_half_years: int = 4,
) -> DataFrame:
    """Train on half-years that ended by ``cut_off`` and score the policies active on that date.

    ``training_half_years`` limits the training set to one row per active policy for each of that
    many half-years before the cut-off. The features always cover the full history.
    """
    training_dates = [
        month_start(cut_off, -HORIZON_MONTHS * (n + 1))
        for n in range(training_half_years)
    ]
    snapshots = staged(
        build_policy_snapshots(policies, premiums, [*training_dates, cut_off])
    )
    train_df = snapshots.filter(col("day") < cut_off).withColumnRenamed(
        "lapsed", "label"
    )
    training.fit_and_save(
        train_df, list(_FEATURES), training.build_classifier(penalty=0.002), folder
    )
    scores = training.score(snapshots.filter(col("day") == cut_off), folder).selectExpr(
        "policy_number", "lapsed", "probability AS lapse_probability"
    )
    metrics = training.compute_classification_metrics(
        scores, "lapsed", "lapse_probability"
    )
    training.write_metrics(metrics, folder)
    return scores


def run_lapse_prediction(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = MID_YEAR,
    model_dir: str | None = None,
    training_half_years: int = 4,
) -> DataFrame:
    """Predict the probability that each policy active at a cut-off lapses within six months."""
    data = Dataset(spark, data_dir)
    folder = model_dir or work_folder(spark, "lapse-model")
    return predict_lapse(
        data.policies(), data.premiums(), folder, cut_off, training_half_years
    )
