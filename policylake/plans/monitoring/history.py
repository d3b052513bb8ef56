"""Data quality checks on stored events: ingestion delay, referential integrity and anomalies."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    lit,
    when,
)

from policylake.events import CLAIM, POLICY, EventType
from policylake.functions.insurance import is_event_type
from policylake.functions.utc import before, millis_between, utc_date, utc_month
from policylake.operators.keyed import EVENT_ORDER
from policylake.operators.ordered import aggregate_over_key, with_window_measures
from policylake.operators.percentiles import compute_distribution, percentile
from policylake.plans.dashboards.reports import get_monetary_entries
from policylake.sources.dataset import Dataset, union_event_types

# Earlier timestamps are usually epoch seconds sent in place of milliseconds.
_EARLIEST_PLAUSIBLE_DAY = date(2000, 1, 1)
_AUDIT_CHECKS_BY_EVENT_TYPE = {
    POLICY: {"end_before_start": "policy_end_date < policy_start_date"},
    CLAIM: {
        "approved_over_claimed": "approved_amount > claim_amount",
        "negative_days": "days_to_process < 0",
    },
}


def ingestion_delay_profile(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-ingestion delay by ``source`` and ingestion month."""
    group_columns = ["source", "ingest_month"]
    delays = events.select(
        "source",
        utc_month("ingested_at").alias("ingest_month"),
        utc_month("event_timestamp").alias("event_month"),
        millis_between("event_timestamp", "ingested_at").alias("delay"),
    )
    prior_month_count = expr("count_if(event_month < ingest_month) AS from_prior_month")
    return (
        compute_distribution(delays, group_columns, "delay", prior_month_count)
        .groupBy(*group_columns)
        .agg(
            F.sum("frequency").alias("events"),
            expr("sum(IF(delay < 0, frequency, 0)) AS early_events"),
            F.sum("from_prior_month").alias("prior_month_events"),
            *(
                percentile("delay", percent).alias(f"p{percent}_ms")
                for percent in (50, 95, 99)
            ),
            F.max("delay").alias("max_ms"),
        )
    )


def report_restatements(history: Dataset, closing_days: int = 5) -> DataFrame:
    """Return monthly monetary totals restated by events that arrived after month-end close.

    A month closes ``closing_days`` after its end. ``change_ratio`` is the change divided by the
    amount at close, or null if that amount was 0.
    """
    close_date = date_add(add_months(utc_month(), 1), closing_days)
    entries = get_monetary_entries(history).filter("amount IS NOT NULL")
    return (
        entries.withColumn("late", utc_date("ingested_at") >= close_date)
        .groupBy(utc_month().alias("report_month"), "total")
        .agg(
            expr("sum(IF(late, 0, amount)) AS amount_at_close"),
            F.sum("amount").alias("amount_now"),
            count_if("late").alias("late_events"),
            F.max("ingested_at").alias("last_changed_at"),
        )
        .filter("late_events > 0")
        .selectExpr("*", "try_divide(amount_now, amount_at_close) - 1 AS change_ratio")
    )


def orphan_references(
    policies: DataFrame, claims: DataFrame, premiums: DataFrame, products: DataFrame
) -> DataFrame:
    """Find orphaned foreign keys: claim or premium policy numbers, and policy product codes."""

    def select_references(
        events: DataFrame, source: str, foreign_key: str
    ) -> DataFrame:
        return events.selectExpr(
            f"'{source}' AS source",
            f"{foreign_key} AS missing_key",
            "customer_id",
            "event_timestamp",
        )

    def find_orphans(references: DataFrame, parent_keys: DataFrame) -> DataFrame:
        return (
            references.groupBy("source", "missing_key")
            .agg(
                count("*").alias("events"),
                count_distinct("customer_id").alias("customers"),
                F.min("event_timestamp").alias("first_event_at"),
                F.max("event_timestamp").alias("last_event_at"),
            )
            .join(
                parent_keys.toDF("known").distinct(),
                expr("missing_key = known"),
                "left_anti",
            )
        )

    policy_references = select_references(claims, "claim", "policy_number").union(
        select_references(premiums, "premium", "policy_number")
    )
    return find_orphans(policy_references, policies.select("policy_number")).union(
        find_orphans(
            select_references(policies, "policy", "product_code"),
            products.select("product_code"),
        )
    )


def audit_events(events: DataFrame, event_type: EventType) -> DataFrame:
    """Flag implausible values not covered by business rules, with one row per event and finding."""

    def apply_checks(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
        findings = array(*(when(condition, name) for name, condition in checks.items()))
        return df.select(
            lit(event_type.name).alias("source"),
            "event_id",
            explode(findings).alias("finding"),
        ).filter("finding IS NOT NULL")

    # Put the timestamp first so the sort avoids string comparisons for most rows.
    payload_columns = [
        name for name in event_type.field_names if name not in EVENT_ORDER
    ]
    duplicate_key = ["event_timestamp", *payload_columns]
    with_first_id = with_window_measures(
        events,
        duplicate_key,
        ["event_id"],
        first_id=aggregate_over_key(F.min, col("event_id")),
    )
    return apply_checks(
        with_first_id,
        {
            "unlisted_event_type": ~is_event_type(*event_type.listed_codes),
            "time_before_2000": before(_EARLIEST_PLAUSIBLE_DAY),
            "time_after_ingestion": expr("event_timestamp > ingested_at"),
            "repeated_fact": expr("first_id < event_id"),
            **{
                name: expr(condition)
                for name, condition in _AUDIT_CHECKS_BY_EVENT_TYPE.get(
                    event_type, {}
                ).items()
            },
        },
    )


def run_ingestion_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion delay to show when monthly reports become stable."""
    return ingestion_delay_profile(Dataset(spark, data_dir).all_events())


def run_report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving events have changed monthly monetary totals since close."""
    return report_restatements(Dataset(spark, data_dir))


def run_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown policies on claims or premiums, and unknown products on policies."""
    dataset = Dataset(spark, data_dir)
    return orphan_references(
        dataset.policies(), dataset.claims(), dataset.premiums(), dataset.products()
    )


def run_unchecked_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored events with implausible values that validation does not catch."""
    dataset = Dataset(spark, data_dir)
    return union_event_types(
        lambda event_type: audit_events(dataset.events(event_type), event_type)
    )
