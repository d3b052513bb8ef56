"""Rank claims by anomaly score for fraud investigation."""

from itertools import accumulate, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, greatest, lit

from policylake import codes
from policylake.functions.insurance import is_event_type
from policylake.models.claim_decisions import join_submissions_to_policies
from policylake.models.training import to_select_exprs
from policylake.operators.ordered import running_count, with_window_measures
from policylake.operators.skew import HotKeys, broadcast_if_small
from policylake.sources.dataset import Dataset
from policylake.sources.folders import staged

# Per-claim feature expressions. Nulls, where the policy is unknown, are imputed with the mean.
_FEATURES = {
    "size": "log1p(greatest(claim_amount, 0))",
    "share_of_cover": "ln(try_divide(claim_amount, state.coverage_amount))",
    "policy_age": "log1p(IF(policy_age_days < 0, 0, policy_age_days))",
    "not_in_force": "double(policy_active IS NOT TRUE)",
    "other_claimant": "double(customer_id != state.customer_id)",
    "claims_on_policy": "ln(submissions)",
    "arrears_on_policy": "log1p(greatest(worst_days_overdue, 0))",
}
# Added to each feature's variance, so a constant or very rare feature cannot dominate the score.
_VARIANCE_FLOOR = 0.01
# Scores are bucketed into bands of this width for ranking. The highest band has no upper bound.
_BAND_WIDTH, _BANDS = 0.1, 100


def build_claim_features(
    claims: DataFrame, policies: DataFrame, premiums: DataFrame
) -> DataFrame:
    """Build numeric size, timing, claimant and policy history features for each submitted claim."""
    submitted = claims.filter(is_event_type(codes.CLAIM_SUBMITTED))
    policy_history = (
        submitted.selectExpr("policy_number", "1 AS submissions", "0 AS days_overdue")
        .union(
            premiums.filter("days_overdue > 0").selectExpr(
                "policy_number", "0", "days_overdue"
            )
        )
        .groupBy("policy_number")
        .agg(
            F.sum("submissions").alias("submissions"),
            F.max("days_overdue").alias("worst_days_overdue"),
        )
    )
    enriched_claims = join_submissions_to_policies(claims, policies)
    return (
        HotKeys.of(submitted, ["policy_number"])
        .join(enriched_claims, policy_history)
        .selectExpr(
            "claim_id",
            "policy_number",
            "customer_id",
            "claim_type",
            "claim_amount",
            "event_timestamp AS submitted_at",
            *to_select_exprs(_FEATURES),
        )
    )


def _center_features(features: DataFrame) -> DataFrame:
    """Subtract the mean for the claim type from each feature."""
    mean_exprs = [avg(feature).alias(f"usual_{feature}") for feature in _FEATURES]
    means_by_type = staged(features.groupBy("claim_type").agg(*mean_exprs))
    return (
        features.join(broadcast_if_small(means_by_type), "claim_type")
        .withColumns(
            {name: F.expr(f"coalesce({name} - usual_{name}, 0)") for name in _FEATURES}
        )
        .select(*features.columns)
    )


def _compute_precision_matrix(deviations: DataFrame) -> np.ndarray:
    pairs = combinations_with_replacement(_FEATURES, 2)
    covariances = deviations.selectExpr(
        *(f"coalesce(avg({a} * {b}), 0)" for a, b in pairs)
    ).first()
    upper = np.zeros((len(_FEATURES), len(_FEATURES)))
    upper[np.triu_indices_from(upper)] = covariances
    return np.linalg.inv(
        upper + np.triu(upper, 1).T + _VARIANCE_FLOOR * np.eye(len(_FEATURES))
    )


def _rank_by_score(scored: DataFrame) -> DataFrame:
    """Rank claims by descending score within each band, offset by the row count of higher bands."""
    band = greatest(_BANDS - 1 - floor(col("anomaly_score") / _BAND_WIDTH), lit(0))
    banded = scored.withColumns(
        {"band": band.cast("int"), "negated": -col("anomaly_score")}
    )
    band_sizes = dict(banded.groupBy("band").count().take(_BANDS))
    band_offsets = lit(
        list(accumulate((band_sizes.get(i, 0) for i in range(_BANDS)), initial=0))
    )
    ranked = with_window_measures(
        banded, ["band"], ["negated", "claim_id"], place=running_count()
    )
    global_rank = band_offsets[col("band")] + col("place")
    return ranked.select(*scored.columns, global_rank.alias("anomaly_rank"))


def score_claim_anomalies(
    claims: DataFrame, policies: DataFrame, premiums: DataFrame
) -> DataFrame:
    """Rank each submitted claim by its Mahalanobis distance from the mean for its claim type.

    The distance accounts for correlation, so a rare combination of individually common values also
    scores highly. ``main_reason`` names the feature that contributes most to the distance.
    """
    deviations = _center_features(
        staged(build_claim_features(claims, policies, premiums))
    )
    contributions = {
        feature: f"{feature} * ({' + '.join(f'{w:.9e}D * {other}' for w, other in zip(weights, _FEATURES))})"
        for feature, weights in zip(_FEATURES, _compute_precision_matrix(deviations))
    }
    contribution_structs = ", ".join(
        f"({feature} AS share, '{feature}' AS trait)" for feature in _FEATURES
    )
    scored = (
        deviations.withColumns(
            {feature: F.expr(expr) for feature, expr in contributions.items()}
        )
        .selectExpr(
            "*",
            f"round(sqrt(greatest({' + '.join(_FEATURES)}, 0)), 6) AS anomaly_score",
            f"greatest({contribution_structs}).trait AS main_reason",
        )
        .drop(*_FEATURES)
    )
    return _rank_by_score(staged(scored))


def run_claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank claims by a joint anomaly score over size, timing, claimant and policy history."""
    data = Dataset(spark, data_dir)
    return score_claim_anomalies(data.claims(), data.policies(), data.premiums())
