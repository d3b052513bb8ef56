"""New business reports: subtotals, trends and agent rankings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    try_divide,
    year,
)

from policylake import codes
from policylake.functions.insurance import is_active, is_event_type
from policylake.functions.utc import utc_date, utc_month, utc_quarter
from policylake.operators.keyed import earliest_event, latest_event
from policylake.operators.lifecycles import with_product_type
from policylake.periods import LAST_THREE_YEARS, Period
from policylake.sources.dataset import Dataset

_CUBE_DIMENSIONS = ("report_month", "product_type", "channel")
_TREND_DAYS = 28


def build_new_business_cube(policies: DataFrame, products: DataFrame) -> DataFrame:
    """Cube new business by month, product type and channel; ``grouped_by`` is the grouping set."""
    issued = with_product_type(
        policies.filter(is_event_type(codes.POLICY_ISSUED)), products
    )
    grouping_labels_sql = ", ".join(
        f"IF(grouping({name}) = 0, '{name}', NULL)" for name in _CUBE_DIMENSIONS
    )
    cube = (
        issued.withColumn("report_month", utc_month())
        .cube(*_CUBE_DIMENSIONS)
        .agg(
            count("*").alias("new_policies"),
            count_distinct("customer_id").alias("customers"),
            F.sum("coverage_amount").alias("total_coverage"),
            F.sum("annual_premium").alias("total_premium"),
            expr(f"concat_ws(',', {grouping_labels_sql}) AS subset"),
        )
    )
    return cube.selectExpr("IF(subset = '', 'total', subset) AS grouped_by", "*").drop(
        "subset"
    )


def compute_new_business_trend(
    policies: DataFrame, products: DataFrame, period: Period = LAST_THREE_YEARS
) -> DataFrame:
    """Compute new premium per product type for every day, with rolling 28-day and YTD totals."""
    lookback_start = min(
        period.start - timedelta(2 * _TREND_DAYS), period.start.replace(month=1, day=1)
    )
    issued = policies.filter(
        is_event_type(codes.POLICY_ISSUED) & Period(lookback_start, period.end).holds()
    )
    new_business = with_product_type(issued, products).select(
        "product_type", utc_date().alias("report_date"), "annual_premium"
    )
    report_date = explode(sequence(lit(lookback_start), lit(period.last_day)))
    date_spine = (
        products.select("product_type")
        .distinct()
        .withColumn("report_date", report_date)
    )
    daily_totals = (
        new_business.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("product_type", "report_date")
        .agg(
            expr("count(annual_premium) AS new_policies"),
            expr("coalesce(sum(annual_premium), 0) AS premium"),
        )
    )
    daily_window = Window.partitionBy("product_type").orderBy("report_date")
    ytd_window = Window.partitionBy("product_type", year("report_date")).orderBy(
        "report_date"
    )
    rolling_premium = F.sum("premium").over(
        daily_window.rowsBetween(1 - _TREND_DAYS, 0)
    )
    prior_rolling_premium = F.sum("premium").over(
        daily_window.rowsBetween(1 - 2 * _TREND_DAYS, -_TREND_DAYS)
    )
    return daily_totals.withColumns(
        {
            "premium_28d": rolling_premium,
            "premium_ytd": F.sum("premium").over(ytd_window),
            "growth_28d": try_divide(rolling_premium, prior_rolling_premium),
        }
    ).filter(col("report_date") >= period.start)


def agent_leaderboard(policies: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each quarter's top agents by premium at issue, with their terminated policy counts."""
    first_issue = earliest_event(
        "agent_id", "annual_premium", where=is_event_type(codes.POLICY_ISSUED)
    )
    agent_policies = (
        policies.groupBy("policy_number")
        .agg(
            first_issue.alias("issue"),
            latest_event("event_type")["event_type"].alias("status"),
        )
        .select("issue.*", "status")
        .filter("agent_id IS NOT NULL")
    )
    agent_totals = agent_policies.groupBy(
        utc_quarter().alias("report_quarter"), "agent_id"
    ).agg(
        count("*").alias("policies"),
        F.sum("annual_premium").alias("total_premium"),
        count_if(~is_active("status")).alias("ended_policies"),
    )
    # Spark applies the limit before the shuffle, so no task receives all of a quarter's agents.
    rank_window = Window.partitionBy("report_quarter").orderBy(
        desc("total_premium"), "agent_id"
    )
    return (
        agent_totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("report_quarter", "place", *agent_totals.drop("report_quarter").columns)
    )


def run_new_business_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new business with all subtotals by month, product type and channel."""
    dataset = Dataset(spark, data_dir)
    return build_new_business_cube(dataset.policies(), dataset.products())


def run_new_business_trend(
    spark: SparkSession, data_dir: str, period: Period = LAST_THREE_YEARS
) -> DataFrame:
    """Report daily new premium per product type with rolling and year-to-date totals."""
    dataset = Dataset(spark, data_dir)
    return compute_new_business_trend(dataset.policies(), dataset.products(), period)


def run_agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each quarter's top ten agents and how many of their policies have since terminated."""
    return agent_leaderboard(Dataset(spark, data_dir).policies())
