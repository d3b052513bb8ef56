"""Earned premium, recognised over the coverage period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, lit, trunc

from policylake.functions.rounding import divide_half_up
from policylake.functions.utc import utc_date
from policylake.operators.levels import compute_running_totals
from policylake.operators.lifecycles import get_portfolio_movements, with_product_type
from policylake.periods import LAST_THREE_YEARS, Period
from policylake.sources.dataset import Dataset


def earned_premium(
    policies: DataFrame, products: DataFrame, period: Period = LAST_THREE_YEARS
) -> DataFrame:
    """Compute earned premium by month and product type, regardless of billing or payment dates.

    A policy earns 1/365 of its annual premium for each day it is in force at end of day. Unknown
    products have a null product type.
    """
    start_date = lit(period.start)
    day_offset = datediff(utc_date(), start_date)
    movements = get_portfolio_movements(
        policies, day_offset, period.days, "product_code", "annual_premium"
    )
    deltas = with_product_type(movements, products, "left").selectExpr(
        "product_type", "step", "sign AS policies", "sign * annual_premium AS premium"
    )
    report_month = trunc(date_add(start_date, col("step")), "month")
    return (
        compute_running_totals(
            deltas, ["product_type"], ["policies", "premium"], period.days
        )
        .filter("policies > 0")
        .groupBy(report_month.alias("report_month"), "product_type")
        .agg(
            F.sum("policies").alias("policy_days"),
            divide_half_up(F.sum("premium"), lit(365), 20, 2).alias("earned_premium"),
        )
    )


def run_earned_premium(
    spark: SparkSession, data_dir: str, period: Period = LAST_THREE_YEARS
) -> DataFrame:
    """Report premium earned daily by in-force policies, aggregated by month and product type."""
    dataset = Dataset(spark, data_dir)
    return earned_premium(dataset.policies(), dataset.products(), period)
