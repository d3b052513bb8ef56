"""Policy retention: persistency cohorts, survival curves and status projections."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lead,
    lit,
    map_from_arrays,
    product,
    struct,
    try_divide,
    when,
)

from policylake import codes
from policylake.functions.insurance import is_active, is_event_type
from policylake.functions.utc import before, month_offset, utc_date, utc_month
from policylake.operators.keyed import earliest_event, latest_event
from policylake.operators.lifecycles import (
    get_period_end_states,
    get_first_active_periods,
)
from policylake.periods import LAST_YEAR, YEAR_END, Period
from policylake.sources.dataset import Dataset

PERSISTENCY_MONTHS = (3, 6, 13, 25)
_STATES = ("ACTIVE", *codes.POLICY_TERMINATIONS)


def persistency_cohorts(
    policies: DataFrame,
    cut_off: date = YEAR_END,
    horizons: Sequence[int] = PERSISTENCY_MONTHS,
) -> DataFrame:
    """Compute the share of policies and premium still active per issue month and horizon."""
    monthly_states = policies.groupBy("policy_number", utc_month().alias("month")).agg(
        earliest_event(
            "annual_premium", where=is_event_type(codes.POLICY_ISSUED)
        ).alias("issue"),
        latest_event("event_type")["event_type"].alias("event_type"),
    )
    # There is one row per policy and month, so collect_list is bounded by the number of months.
    issued = (
        monthly_states.groupBy("policy_number")
        .agg(
            F.min("issue").alias("issue"),
            collect_list(struct("month", is_active().alias("active"))).alias("states"),
        )
        .filter("issue IS NOT NULL")
        .withColumn("cohort_month", utc_month("issue.event_timestamp"))
    )
    horizon_states = (
        issued.withColumn("months_after", explode(lit(list(horizons))))
        .withColumn("check_day", add_months("cohort_month", "months_after"))
        .filter(col("check_day") <= cut_off)
        .selectExpr(
            "*",
            "array_max(filter(states, s -> s.month < check_day)).active AS persists",
        )
    )
    return horizon_states.groupBy("cohort_month", "months_after").agg(
        expr("count(*) AS issued"),
        expr("count_if(persists) AS persisting"),
        expr("count_if(persists) / count(*) AS persistency"),
        expr(
            "try_divide(sum(IF(persists, issue.annual_premium, 0)), sum(issue.annual_premium))"
            " AS premium_persistency"
        ),
    )


def policy_survival_curve(policies: DataFrame, cut_off: date = YEAR_END) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of policy duration in days, per sales channel."""
    end_date = coalesce(utc_date("ended_at"), lit(cut_off))
    durations = (
        get_first_active_periods(policies.filter(before(cut_off)), "channel")
        .groupBy(
            "channel", datediff(end_date, utc_date("issued_at")).alias("duration_days")
        )
        .agg(count("ended_at").alias("ended"), count("*").alias("policies"))
    )
    at_risk_window = Window.partitionBy("channel").orderBy(desc("duration_days"))
    survival_window = Window.partitionBy("channel").orderBy("duration_days")
    return (
        durations.withColumn("at_risk", F.sum("policies").over(at_risk_window))
        .filter("ended > 0")
        .withColumn(
            "survival", product(expr("1 - ended / at_risk")).over(survival_window)
        )
        .drop("policies")
    )


def _aggregate_state_transitions(
    policies: DataFrame, observation_period: Period
) -> DataFrame:
    """Count spells and monthly self-transitions by ``state`` and ``next_state``.

    ``next_state`` is null for a policy's latest spell.
    """
    # Month-start snapshots are indexed from 0; an event first appears in the following snapshot.
    snapshot_index = greatest(month_offset(observation_period.start) + 1, lit(0))
    states = get_period_end_states(
        policies.filter(before(observation_period.end)), snapshot_index
    ).withColumn("state", when(is_active(), _STATES[0]).otherwise(col("event_type")))
    policy_window = Window.partitionBy("policy_number").orderBy("period")
    self_transitions = (
        lead("period", 1, observation_period.months + 1).over(policy_window)
        - col("period")
        - 1
    )
    return (
        states.withColumns(
            {"next_state": lead("state").over(policy_window), "stays": self_transitions}
        )
        .groupBy("state", "next_state")
        .agg(count("*").alias("spells"), F.sum("stays").alias("stays"))
    )


def _fit_markov_chain(transition_counts: DataFrame) -> DataFrame:
    """Fit a Markov chain and return it as a single row.

    ``policies`` holds the current count per state and ``chances`` the monthly transition matrix.
    """
    state = col("state")
    next_state = col("next_state")

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0.0))

    def estimate_probability(source: str, target: str) -> Column:
        self_transitions = sum_if("stays", state == source)
        transitions = sum_if("spells", (state == source) & (next_state == target))
        total_transitions = (
            sum_if("spells", (state == source) & next_state.isNotNull())
            + self_transitions
        )
        probability = try_divide(
            transitions + self_transitions if source == target else transitions,
            total_transitions,
        )
        return coalesce(probability, lit(float(source == target)))

    current_counts = [
        sum_if("spells", (state == name) & next_state.isNull()) for name in _STATES
    ]
    transition_matrix = [
        array(*(estimate_probability(source, target) for target in _STATES))
        for source in _STATES
    ]
    return transition_counts.agg(
        array(*current_counts).alias("policies"),
        array(*transition_matrix).alias("chances"),
    )


def project_policy_statuses(
    policies: DataFrame, observation_period: Period = LAST_YEAR, months: int = 36
) -> DataFrame:
    """Project monthly policy counts per state using a Markov chain fitted to the given period."""
    state_indices = range(len(_STATES))
    transition_matrix = col("chances")

    def apply_transition(counts: Column, month: Column) -> Column:
        return array(
            *(
                sum(counts[i] * transition_matrix[i][j] for i in state_indices)
                for j in state_indices
            )
        )

    projected_counts = aggregate(
        expr("sequence(1, months_ahead)"), "policies", apply_transition
    )
    return (
        _fit_markov_chain(_aggregate_state_transitions(policies, observation_period))
        .selectExpr("*", f"explode(sequence(1, {months})) AS months_ahead")
        .select(
            "months_ahead",
            explode(map_from_arrays(lit(list(_STATES)), projected_counts)),
        )
        .toDF("months_ahead", "state", "expected_policies")
    )


def run_persistency_cohorts(
    spark: SparkSession, data_dir: str, cut_off: date = YEAR_END
) -> DataFrame:
    """Report the persistency of each issue-month cohort after 3, 6, 13 and 25 months."""
    return persistency_cohorts(Dataset(spark, data_dir).policies(), cut_off)


def run_policy_survival_curve(
    spark: SparkSession, data_dir: str, cut_off: date = YEAR_END
) -> DataFrame:
    """Estimate policy survival per channel, treating policies still in force as right-censored."""
    return policy_survival_curve(Dataset(spark, data_dir).policies(), cut_off)


def run_status_projection(
    spark: SparkSession, data_dir: str, period: Period = LAST_YEAR
) -> DataFrame:
    """Project the status distribution of existing policies over the next 36 months."""
    return project_policy_statuses(Dataset(spark, data_dir).policies(), period)
