"""SQL temp views over the tables and standard reports, for dashboards and ad-hoc queries.

Views are not materialized, but only read the files that existed at registration. Re-register a
view after a write to see the new rows, or use a store's views in ``lasting``, which stay current.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from policylake.events import EVENT_TYPES
from policylake.operators.validation import enrich
from policylake.plans.dashboards import reports
from policylake.sources.dataset import Dataset

VIEWS: dict[str, Callable[[Dataset], DataFrame]] = {
    "v_daily_new_policies": lambda d: reports.daily_new_policies(
        d.policies(), d.products()
    ),
    "v_policy_status_snapshot": lambda d: reports.policy_status_snapshot(d.policies()),
    "v_monthly_claim_analysis": lambda d: reports.monthly_claim_analysis(d.claims()),
    "v_premium_collection_rate": lambda d: reports.premium_collection_rate(
        d.premiums()
    ),
    "v_customer_360": lambda d: reports.customer_360(
        d.policies(), d.claims(), d.premiums()
    ),
}

DASHBOARD_OVERVIEW_SQL = """
    SELECT 'v_daily_new_policies' AS view_name, count(*) AS row_count,
           sum(total_premium) AS headline_total
    FROM v_daily_new_policies
    UNION ALL
    SELECT 'v_policy_status_snapshot', count(*), sum(coverage_amount)
    FROM v_policy_status_snapshot
    UNION ALL
    SELECT 'v_monthly_claim_analysis', count(*), sum(total_paid_amount)
    FROM v_monthly_claim_analysis
    UNION ALL
    SELECT 'v_premium_collection_rate', count(*), sum(collected_amount)
    FROM v_premium_collection_rate
    UNION ALL
    SELECT 'v_customer_360', count(*), sum(total_annual_premium)
    FROM v_customer_360
"""


def register_view(dataset: Dataset, name: str) -> DataFrame:
    """Create or replace a report's temp view and return it as a DataFrame."""
    VIEWS[name](dataset).createOrReplaceTempView(name)
    return dataset.spark.table(name)


def register_all_views(dataset: Dataset) -> None:
    """Create or replace temp views for the raw tables, ``dim_product`` and the five reports."""
    for kind in EVENT_TYPES:
        enrich(dataset.events(kind), kind).createOrReplaceTempView(kind.table)
    dataset.products().createOrReplaceTempView("dim_product")
    for name in VIEWS:
        register_view(dataset, name)


def execute_sql(dataset: Dataset, statement: str) -> DataFrame:
    """Refresh the table and report views, then run a user's SQL statement against them."""
    register_all_views(dataset)
    return dataset.spark.sql(statement)


def run_daily_new_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily new business by product and channel."""
    return register_view(Dataset(spark, data_dir), "v_daily_new_policies")


def run_policy_status_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every policy's current status and terms."""
    return register_view(Dataset(spark, data_dir), "v_policy_status_snapshot")


def run_monthly_claim_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approval rate, payout, processing time and loss ratio by month and claim type."""
    return register_view(Dataset(spark, data_dir), "v_monthly_claim_analysis")


def run_premium_collection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly collection rate, overdue events and lapse risk."""
    return register_view(Dataset(spark, data_dir), "v_premium_collection_rate")


def run_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's active coverage, claims, lapse risk and tier."""
    return register_view(Dataset(spark, data_dir), "v_customer_360")


def run_sql_views_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query each report's row count and headline total through the SQL views."""
    return execute_sql(Dataset(spark, data_dir), DASHBOARD_OVERVIEW_SQL)
