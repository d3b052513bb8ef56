"""Predict a claim's outcome and processing time from the data available at submission."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import datediff, log1p, percentile_approx

from policylake import codes
from policylake.functions.insurance import is_active
from policylake.functions.utc import before, utc_date
from policylake.models import training
from policylake.operators.lifecycles import get_claim_milestones
from policylake.operators.ordered import as_of_join
from policylake.periods import MID_YEAR
from policylake.sources.dataset import Dataset
from policylake.sources.folders import staged, work_folder

_LOG_AMOUNT = "log1p(greatest(claim_amount, 0))"
_REJECTION_FEATURES = {
    "claim_type": "claim_type",
    "log_amount": _LOG_AMOUNT,
    "no_policy": "int(state IS NULL)",
    "policy_ended": "int(NOT policy_active)",
    "first_quarter": "int(policy_age_days < 90)",
    "first_half_year": "int(policy_age_days < 180)",
    "first_year": "int(policy_age_days < 365)",
    "over_coverage": "int(claim_amount > state.coverage_amount)",
    "other_claimant": "int(customer_id != state.customer_id)",
}


def _get_submitted_claims(claims: DataFrame, *columns: str) -> DataFrame:
    return get_claim_milestones(claims, *columns).select(
        "claim_id", "submission.*", "decision"
    )


def _decided_before(cut_off: date) -> Column:
    return before(cut_off) & before(cut_off, "decision.event_timestamp")


def join_submissions_to_policies(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Join each submission and its ``decision`` to the policy ``state`` and age at submission."""
    claim_columns = ("policy_number", "customer_id", "claim_type", "claim_amount")
    policy_columns = (
        "event_type",
        "customer_id",
        "coverage_amount",
        "policy_start_date",
    )
    joined = as_of_join(
        staged(_get_submitted_claims(claims, *claim_columns)),
        policies,
        "policy_number",
        policy_columns,
    )
    return joined.withColumns(
        {
            "policy_active": is_active("state.event_type"),
            "policy_age_days": datediff(utc_date(), "state.policy_start_date"),
        }
    )


def predict_claim_rejection(
    claims: DataFrame, policies: DataFrame, folder: str, cut_off: date = MID_YEAR
) -> DataFrame:
    """Train on claims decided before ``cut_off`` and score those submitted on or after it."""
    features = staged(
        join_submissions_to_policies(claims, policies).selectExpr(
            "claim_id",
            "event_timestamp",
            "decision",
            f"decision.event_type = '{codes.CLAIM_REJECTED}' AS label",
            *training.to_select_exprs(_REJECTION_FEATURES),
        )
    )
    train_df = features.filter(_decided_before(cut_off))
    training.fit_and_save(
        train_df, list(_REJECTION_FEATURES), training.build_classifier(0.002), folder
    )
    scores = training.score(features.filter(~before(cut_off)), folder).selectExpr(
        "claim_id", "label AS rejected", "probability AS rejection_probability"
    )
    metrics = training.compute_classification_metrics(
        scores, "rejected", "rejection_probability"
    )
    training.write_metrics(metrics, folder)
    return scores


def predict_claim_duration(
    claims: DataFrame, folder: str, cut_off: date = MID_YEAR
) -> DataFrame:
    """Predict the days to a decision for claims submitted on or after ``cut_off``.

    The model is a linear regression on log-transformed days, so it predicts the typical duration
    for a claim's type and size and is not skewed by a few long-running outliers.
    """
    features = staged(
        _get_submitted_claims(claims, "claim_type", "claim_amount").selectExpr(
            "*",
            f"{_LOG_AMOUNT} AS log_amount",
            "decision.days_to_process AS actual_days",
        )
    )
    decided_claims = features.filter(_decided_before(cut_off))
    train_df = decided_claims.filter("actual_days >= 0").withColumn(
        "label", log1p("actual_days")
    )
    regression = LinearRegression(regParam=0.001, solver="normal", weightCol="weight")
    training.fit_and_save(train_df, ["claim_type", "log_amount"], regression, folder)
    predictions = training.score(features.filter(~before(cut_off)), folder).selectExpr(
        "claim_id",
        "actual_days",
        "expm1(least(greatest(prediction, 0), 21)) AS predicted_days",
    )
    median = decided_claims.agg(percentile_approx("actual_days", 0.5))
    eval_df = predictions.withColumn("median", median.scalar())
    training.write_metrics(
        eval_df.selectExpr(
            "count(actual_days) AS cases",
            "avg(abs(actual_days - predicted_days)) AS mean_absolute_error",
            "avg(abs(double(actual_days) - median)) AS error_of_training_median",
        ),
        folder,
    )
    return predictions


def run_claim_rejection_prediction(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = MID_YEAR,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the rejection probability for each claim submitted on or after a cut-off."""
    data = Dataset(spark, data_dir)
    folder = model_dir or work_folder(spark, "rejection-model")
    return predict_claim_rejection(data.claims(), data.policies(), folder, cut_off)


def run_claim_duration_prediction(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = MID_YEAR,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the days to a decision for each claim submitted on or after a cut-off."""
    data = Dataset(spark, data_dir)
    folder = model_dir or work_folder(spark, "duration-model")
    return predict_claim_duration(data.claims(), folder, cut_off)
