"""Reconciliation, arrears and late payments for instalments, keyed by policy and due date."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lead,
    lit,
    when,
)

from policylake import codes
from policylake.functions.insurance import is_event_type
from policylake.functions.utc import before
from policylake.operators.keyed import earliest_event
from policylake.periods import YEAR_END
from policylake.sources.dataset import Dataset

INSTALMENT_KEY = ("policy_number", "due_date")

_AGE_BANDS = {
    "owed_0_29": "age < 30",
    "owed_30_59": "age BETWEEN 30 AND 59",
    "owed_60_89": "age BETWEEN 60 AND 89",
    "owed_90_plus": "age >= 90",
}


def _aggregate_instalments(premiums: DataFrame, *bill_columns: str) -> DataFrame:
    """Return each instalment's first ``bill`` and payment totals, ignoring duplicate bills."""
    is_payment = is_event_type(codes.PREMIUM_PAID)
    return (
        premiums.filter(is_event_type(codes.PREMIUM_DUE, codes.PREMIUM_PAID))
        .filter("due_date IS NOT NULL")
        .groupBy(*INSTALMENT_KEY)
        .agg(
            earliest_event("amount", *bill_columns, where=~is_payment).alias("bill"),
            count_if(is_payment).alias("payments"),
            F.sum(when(is_payment, col("amount")).otherwise(0)).alias("paid"),
            F.max(when(is_payment, col("payment_date"))).alias("last_paid_on"),
        )
    )


def instalment_reconciliation(premiums: DataFrame) -> DataFrame:
    """Reconcile billed and paid amounts for each instalment."""
    return _aggregate_instalments(premiums).selectExpr(
        *INSTALMENT_KEY,
        "bill.amount AS billed",
        "payments",
        "paid",
        """CASE WHEN bill IS NULL THEN 'unbilled'
                WHEN payments = 0 THEN 'unpaid'
                WHEN paid < bill.amount THEN 'underpaid'
                WHEN paid > bill.amount THEN 'overpaid'
                ELSE 'settled' END AS status""",
        "datediff(last_paid_on, due_date) AS days_late",
    )


def arrears_aging(premiums: DataFrame, cut_off: date = YEAR_END) -> DataFrame:
    """Sum each customer's arrears by age band as of the day before ``cut_off``.

    Overpayments do not offset other instalments.
    """
    as_of_date = cut_off - timedelta(days=1)
    due_premiums = premiums.filter(before(cut_off) & (col("due_date") <= as_of_date))
    open_instalments = (
        _aggregate_instalments(due_premiums, "customer_id")
        .withColumn("age", datediff(lit(as_of_date), "due_date"))
        .selectExpr("bill.customer_id", "due_date", "age", "bill.amount - paid AS debt")
        .filter("debt > 0")
    )
    return open_instalments.groupBy("customer_id").agg(
        count("*").alias("open_instalments"),
        F.min("due_date").alias("oldest_due_date"),
        *(
            expr(f"sum(IF({condition}, debt, 0)) AS {band}")
            for band, condition in _AGE_BANDS.items()
        ),
    )


def compute_instalment_lateness(premiums: DataFrame) -> DataFrame:
    """Return each instalment's maximum days overdue and whether it received any payment."""
    return (
        premiums.filter("due_date IS NOT NULL")
        .groupBy(*INSTALMENT_KEY)
        .agg(
            F.max("days_overdue").alias("worst_days_overdue"),
            F.max(is_event_type(codes.PREMIUM_PAID)).alias("was_paid"),
        )
    )


def late_payment_streaks(premiums: DataFrame, min_length: int = 2) -> DataFrame:
    """Find streaks of at least ``min_length`` consecutive late instalments per policy."""
    # There is one row per policy and due date, so the window is bounded by the number of dates.
    policy_window = Window.partitionBy("policy_number").orderBy(desc("due_date"))
    streak_id = count_if(col("worst_days_overdue") <= 0).over(policy_window)
    return (
        compute_instalment_lateness(premiums)
        .withColumn("punctual_since", streak_id)
        .filter("worst_days_overdue > 0")
        .groupBy("policy_number", "punctual_since")
        .agg(
            F.min("due_date").alias("first_due_date"),
            F.max("due_date").alias("last_due_date"),
            count("*").alias("instalments"),
            F.max("worst_days_overdue").alias("worst_days_overdue"),
            expr("punctual_since = 0 AS ongoing"),
        )
        .filter(col("instalments") >= min_length)
        .drop("punctual_since")
    )


def arrears_roll_rates(premiums: DataFrame) -> DataFrame:
    """Compute roll rates between delinquency bands for consecutive instalments of a policy."""
    band = expr("""CASE WHEN worst_days_overdue <= 0 THEN 'on_time'
                WHEN worst_days_overdue < 30 THEN 'late_1_29'
                WHEN worst_days_overdue < 60 THEN 'late_30_59'
                ELSE 'late_60_plus' END""")
    next_band = lead(band).over(Window.partitionBy("policy_number").orderBy("due_date"))
    transitions = (
        compute_instalment_lateness(premiums)
        .select(band.alias("from_band"), next_band.alias("to_band"))
        .filter("to_band IS NOT NULL")
        .groupBy("from_band", "to_band")
        .agg(count("*").alias("instalments"))
    )
    from_band_total = F.sum("instalments").over(Window.partitionBy("from_band"))
    return transitions.withColumn("roll_rate", col("instalments") / from_band_total)


def run_instalment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report billed and paid amounts for each premium instalment."""
    return instalment_reconciliation(Dataset(spark, data_dir).premiums())


def run_arrears_aging(
    spark: SparkSession, data_dir: str, cut_off: date = YEAR_END
) -> DataFrame:
    """Report each customer's unpaid premiums at the cut-off date, by age band."""
    return arrears_aging(Dataset(spark, data_dir).premiums(), cut_off)


def run_late_payment_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaks of consecutive overdue instalments per policy."""
    return late_payment_streaks(Dataset(spark, data_dir).premiums())


def run_arrears_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delinquency roll rates from one instalment to the next."""
    return arrears_roll_rates(Dataset(spark, data_dir).premiums())
