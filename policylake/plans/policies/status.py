"""Current, point-in-time and historical policy status reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
)

from policylake.functions.insurance import is_active
from policylake.functions.rounding import percentage
from policylake.functions.utc import (
    MICROS_PER_DAY,
    before,
    micros_between,
    month_offset,
)
from policylake.operators.keyed import EVENT_ORDER, latest_event
from policylake.operators.levels import compute_running_totals
from policylake.operators.lifecycles import (
    get_portfolio_movements,
    get_current_policies,
    with_product_type,
)
from policylake.operators.ordered import (
    next_value,
    aggregate_over_key,
    previous_non_null,
    running_count,
    with_window_measures,
    with_sliced_window_measures,
)
from policylake.operators.skew import HotKeys
from policylake.periods import LAST_THREE_YEARS, MID_YEAR, Period, month_start
from policylake.sources.dataset import Dataset

_VERSIONED_COLUMNS = (
    "event_type",
    "customer_id",
    "product_code",
    "coverage_amount",
    "annual_premium",
)


def compute_policy_status_distribution(policies: DataFrame) -> DataFrame:
    """Compute the count and percentage of policies in each current status."""
    status_counts = (
        get_current_policies(policies)
        .groupBy(col("event_type").alias("current_status"))
        .agg(count("*").alias("policies"))
    )
    total_policies = status_counts.agg(F.sum("policies")).scalar()
    return status_counts.withColumn(
        "share_pct", percentage(col("policies"), total_policies, 5)
    )


def active_policies_as_of(policies: DataFrame, cut_off: date = MID_YEAR) -> DataFrame:
    """Return policies active at the start of ``cut_off``, either as known then or as known now."""
    term_columns = ("customer_id", "coverage_amount", "annual_premium")
    states = (
        policies.filter(before(cut_off))
        .groupBy("policy_number")
        .agg(
            latest_event("event_type", where=before(cut_off, "ingested_at")).alias(
                "known_then"
            ),
            latest_event("event_type", *term_columns).alias("known_now"),
        )
    )
    active_as_reported = coalesce(is_active("known_then.event_type"), lit(False))
    active_as_restated = is_active("known_now.event_type")
    return states.filter(active_as_reported | active_as_restated).select(
        "policy_number",
        col("known_then.event_type").alias("status_then"),
        col("known_now.event_type").alias("status_now"),
        *(f"known_now.{column}" for column in term_columns),
        (active_as_reported != active_as_restated).alias("restated"),
    )


def policy_status_history(policies: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each policy's status, customer, product and amounts."""
    events = policies.select(
        "policy_number", *EVENT_ORDER, struct(*_VERSIONED_COLUMNS).alias("terms")
    )
    hot_keys = HotKeys.of(events, ["policy_number"], EVENT_ORDER)
    version_starts = with_sliced_window_measures(
        events,
        hot_keys,
        earlier_terms=previous_non_null(col("terms")),
        event_no=running_count(),
        all_events=aggregate_over_key(F.sum, lit(1)),
    ).filter("NOT terms <=> earlier_terms")
    versions = with_sliced_window_measures(
        version_starts,
        hot_keys,
        version_no=running_count(),
        successor=next_value(struct("event_timestamp", "event_no")),
    )
    return versions.selectExpr(
        "policy_number",
        "version_no",
        "terms.*",
        "event_timestamp AS valid_from",
        "successor.event_timestamp AS valid_to",
        "coalesce(successor.event_no, all_events + 1) - event_no AS events",
    ).withColumnRenamed("event_type", "status")


def policy_status_transitions(policies: DataFrame) -> DataFrame:
    """Compute transition counts, probabilities and mean days between consecutive policy events."""
    event_pairs = with_window_measures(
        policies.select("policy_number", *EVENT_ORDER, "event_type"),
        ["policy_number"],
        EVENT_ORDER,
        earlier=previous_non_null(struct("event_type", "event_timestamp")),
    )
    elapsed_micros = micros_between("earlier.event_timestamp", "event_timestamp")
    transitions = (
        event_pairs.filter("earlier IS NOT NULL")
        .groupBy(
            expr("earlier.event_type AS from_status"), expr("event_type AS to_status")
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("policy_number").alias("policies"),
            (avg(elapsed_micros) / MICROS_PER_DAY).alias("avg_days"),
        )
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy("from_status"))
    return transitions.select(
        "from_status",
        "to_status",
        "moves",
        "policies",
        share.alias("share"),
        "avg_days",
    )


def month_end_portfolio(
    policies: DataFrame, products: DataFrame, period: Period = LAST_THREE_YEARS
) -> DataFrame:
    """Compute month-end active policies, customers, coverage and premium by product type."""
    term_columns = ("customer_id", "product_code", "coverage_amount", "annual_premium")
    movements = get_portfolio_movements(
        policies, month_offset(period.start), period.months, *term_columns
    )
    customer_deltas = (
        with_product_type(movements, products, "left")
        .groupBy("product_type", "customer_id", "step")
        .agg(
            expr("sum(sign) AS policies"),
            expr("sum(sign * coverage_amount) AS total_coverage"),
            expr("sum(sign * annual_premium) AS total_annual_premium"),
        )
    )
    active_policy_count = F.sum("policies").over(
        Window.partitionBy("product_type", "customer_id").orderBy("step")
    )
    deltas = customer_deltas.withColumn("held", active_policy_count).selectExpr(
        "*", "int(held > 0) - int(held - policies > 0) AS customers"
    )
    metric_columns = ["policies", "customers", "total_coverage", "total_annual_premium"]
    portfolio = compute_running_totals(
        deltas, ["product_type"], metric_columns, period.months
    )
    report_month = add_months(lit(month_start(period.start)), col("step"))
    return portfolio.filter("policies > 0").select(
        report_month.alias("report_month"), "product_type", *metric_columns
    )


def run_policy_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of policies by current status."""
    return compute_policy_status_distribution(Dataset(spark, data_dir).policies())


def run_active_policies_as_of(
    spark: SparkSession, data_dir: str, cut_off: date = MID_YEAR
) -> DataFrame:
    """Report policies active as of a past date, flagging restatements from late-arriving events."""
    return active_policies_as_of(Dataset(spark, data_dir).policies(), cut_off)


def run_policy_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build policy versions with validity periods for point-in-time reporting."""
    return policy_status_history(Dataset(spark, data_dir).policies())


def run_policy_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report policy status transitions and their average durations."""
    return policy_status_transitions(Dataset(spark, data_dir).policies())


def run_month_end_portfolio(
    spark: SparkSession, data_dir: str, period: Period = LAST_THREE_YEARS
) -> DataFrame:
    """Report the active policy portfolio at each month end, by product type."""
    dataset = Dataset(spark, data_dir)
    return month_end_portfolio(dataset.policies(), dataset.products(), period)
