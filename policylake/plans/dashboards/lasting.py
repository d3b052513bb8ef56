"""Persistent catalog views of a store's tables and the five reports, for long-running dashboards.

The views are not materialized. Each query lists the store's batches again, so any session sees all
committed batches without a refresh. Catalog views must be defined in SQL, so the report logic is
duplicated here; tests verify that it matches the DataFrame implementations.
"""

import zlib

from pyspark.sql import SparkSession

from policylake import codes
from policylake.sources.folders import glob_paths
from policylake.sources.store import EventStore


def _decimal_division_sql(
    dividend: str, divisor: str, precision: int, scale: int
) -> str:
    quotient = f"try_divide(CAST({dividend} AS DECIMAL(20,0)), CAST({divisor} AS DECIMAL(19,0)))"
    return f"CAST({quotient} AS DECIMAL({precision},{scale}))"


def _events(code: str) -> str:
    return f"count_if(event_type = '{code}')"


_TIER_CASES_SQL = " ".join(
    f"WHEN sum(annual_premium) >= {threshold} THEN '{tier}'"
    for tier, threshold in codes.TIERS
)
_APPROVED, _DUE, _PAID = map(
    _events, (codes.CLAIM_APPROVED, codes.PREMIUM_DUE, codes.PREMIUM_PAID)
)
_MEAN_RATIO_POINTS = _decimal_division_sql(
    "10000 * sum(loss_ratio) FILTER (WHERE loss_ratio > 0)",
    "count_if(loss_ratio > 0)",
    6,
    0,
)

REPORT_VIEWS = {
    "v_daily_new_policies": f"""
        SELECT date_trunc('day', event_timestamp) AS report_date, product_code, product_type,
               channel, count(*) AS new_policies, sum(coverage_amount) AS total_coverage,
               sum(annual_premium) AS total_premium,
               {_decimal_division_sql("sum(annual_premium)", "count(*)", 20, 0)} AS avg_premium
        FROM raw_policy_events JOIN dim_product USING (product_code)
        WHERE event_type = '{codes.POLICY_ISSUED}'
        GROUP BY ALL""",
    "v_policy_status_snapshot": """
        SELECT policy_number, latest.*
        FROM (
            SELECT policy_number, max_by(
                struct(customer_id, product_code, channel, event_type AS current_status,
                       coverage_amount, annual_premium, event_timestamp AS last_event_at),
                struct(event_timestamp, event_id)) AS latest
            FROM raw_policy_events
            GROUP BY policy_number)""",
    "v_monthly_claim_analysis": f"""
        SELECT date_trunc('month', event_timestamp) AS report_month, claim_type,
               count(*) AS total_claims, {_APPROVED} AS approved_claims,
               {_events(codes.CLAIM_REJECTED)} AS rejected_claims,
               {_decimal_division_sql(f"100 * {_APPROVED}", "count(*)", 20, 2)} AS approval_rate_pct,
               sum(approved_amount) AS total_paid_amount,
               {_decimal_division_sql("sum(days_to_process)", "count(*)", 12, 1)} AS avg_process_days,
               CAST({_MEAN_RATIO_POINTS} * 0.0001 AS DECIMAL(6,4)) AS avg_loss_ratio
        FROM raw_claim_events
        GROUP BY ALL""",
    "v_premium_collection_rate": f"""
        SELECT date_trunc('month', event_timestamp) AS report_month,
               {_DUE} AS total_due, {_PAID} AS total_paid,
               {_decimal_division_sql(f"100 * {_PAID}", _DUE, 20, 2)} AS collection_rate_pct,
               {_events(codes.PREMIUM_OVERDUE)} AS overdue_count,
               count_if(is_lapse_risk) AS lapse_risk_count,
               sum(amount) FILTER (WHERE event_type = '{codes.PREMIUM_PAID}') AS collected_amount
        FROM raw_premium_events
        GROUP BY ALL""",
    "v_customer_360": f"""
        SELECT customer_id, count(last_event_at) AS total_policies,
               sum(coverage_amount) AS total_coverage, sum(annual_premium) AS total_annual_premium,
               min(last_event_at) AS first_policy_date, max(last_event_at) AS latest_policy_date,
               sum(claims) AS claim_count, sum(flags) AS lapse_risk_count,
               CASE {_TIER_CASES_SQL} ELSE '{codes.BASE_TIER}' END AS customer_tier
        FROM (
            SELECT customer_id, coverage_amount, annual_premium, last_event_at, 0 claims, 0 flags
            FROM v_policy_status_snapshot WHERE current_status NOT IN {tuple(codes.POLICY_TERMINATIONS)}
            UNION ALL
            SELECT customer_id, NULL, NULL, NULL, 1, 0
            FROM raw_claim_events WHERE event_type = '{codes.CLAIM_SUBMITTED}'
            UNION ALL
            SELECT customer_id, NULL, NULL, NULL, 0, 1 FROM raw_premium_events WHERE is_lapse_risk)
        GROUP BY customer_id
        HAVING total_policies > 0""",
}


def create_views(store: EventStore) -> str:
    """Create the store's database and views if they do not exist, and return the database name."""
    store.create()
    (root,) = glob_paths(store.spark, store.root)
    database = f"policylake_{zlib.crc32(root.encode()):08x}"
    # A view keeps the time zone of the session that defined it.
    session = store.spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    session.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/catalog'")
    session.catalog.setCurrentDatabase(database)
    tables = EventStore(store.spark, root, store.event_types).report_tables()
    queries = {
        name: table.live_query() for name, table in tables.items()
    } | REPORT_VIEWS
    for name, query in queries.items():
        if not session.catalog.tableExists(name):
            session.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {query}")
    return database


def register_store(spark: SparkSession, root: str) -> None:
    """Expose a store's tables and reports as live views and switch the session to their database."""
    spark.catalog.setCurrentDatabase(create_views(EventStore(spark, root)))
