"""Evaluate models on a holdout period and check for data leakage from that period."""

import json
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from policylake.functions.utc import before
from policylake.models import anomalies, claim_decisions, lapse, segments
from policylake.models.poisson import with_fitted_rate
from policylake.periods import MID_YEAR
from policylake.plans.claims.pricing import run_claim_frequency_rating
from policylake.plans.dashboards.reports import customer_360
from policylake.sources.dataset import Dataset
from tests.support.compare import assert_matches_sql, query_sql_table
from tests.support.tables import at, claim, policy, write_tables


@pytest.fixture(scope="module")
def large(spark, large_dir) -> Dataset:
    return Dataset(spark, large_dir)


def read_quality_report(model_dir) -> dict:
    (path,) = (model_dir / "quality").glob("*.json")
    return json.loads(path.read_text())


def assert_roc_auc(labels: pd.Series, probabilities: pd.Series, model_dir) -> None:
    positives = labels.astype(bool)
    auc = (probabilities.rank()[positives].mean() - (positives.sum() + 1) / 2) / (
        ~positives
    ).sum()
    assert auc >= 0.7
    assert 1 / 1.5 <= probabilities.mean() / positives.mean() <= 1.5
    assert read_quality_report(model_dir)["roc_auc"] == pytest.approx(auc, abs=0.005)


def recent_claim_ids(data_dir: str) -> list[str]:
    submissions = query_sql_table("claim_submissions", data_dir).to_pylist()
    return sorted(
        c["claim_id"] for c in submissions if c["event_timestamp"] >= at("2024-07-01")
    )


def test_lapse_model_is_accurate_without_data_leakage(large, tmp_path):
    def predict(policies_df, premiums_df, run_name) -> pd.DataFrame:
        scored_df = lapse.predict_lapse(
            policies_df, premiums_df, str(tmp_path / run_name)
        )
        return scored_df.orderBy("policy_number").toPandas()

    before_cutoff = before(MID_YEAR)
    full = predict(large.policies(), large.premiums(), "full")
    truncated = predict(
        large.policies().where(before_cutoff),
        large.premiums().where(before_cutoff),
        "blind",
    )
    assert_roc_auc(full.lapsed, full.lapse_probability, tmp_path / "full")
    assert list(truncated.policy_number) == list(full.policy_number)
    assert np.allclose(
        truncated.lapse_probability, full.lapse_probability, rtol=0, atol=1e-9
    )


def test_rejection_model_is_accurate_without_data_leakage(large, tmp_path):
    def predict(claims_df, run_name) -> pd.DataFrame:
        model_dir = str(tmp_path / run_name)
        scored_df = claim_decisions.predict_claim_rejection(
            claims_df, large.policies(), model_dir
        )
        return scored_df.orderBy("claim_id").toPandas()

    claims_df = large.claims()
    full = predict(claims_df, "full")
    truncated_claims_df = claims_df.where(
        before(MID_YEAR) | (claims_df.event_type == "CLAIM_SUBMITTED")
    )
    truncated = predict(truncated_claims_df, "blind")
    labelled = full.dropna()
    assert_roc_auc(labelled.rejected, labelled.rejection_probability, tmp_path / "full")
    assert list(full.claim_id) == recent_claim_ids(large.root)
    assert np.allclose(
        truncated.rejection_probability, full.rejection_probability, rtol=0, atol=1e-9
    )


def test_duration_model_outperforms_median_baseline(large, tmp_path):
    predictions = claim_decisions.predict_claim_duration(
        large.claims(), str(tmp_path)
    ).toPandas()
    mae = (predictions.actual_days - predictions.predicted_days).abs().mean()
    report = read_quality_report(tmp_path)
    assert report["mean_absolute_error"] == pytest.approx(mae)
    assert mae <= 0.6 * report["error_of_training_median"]
    assert (
        mae
        <= 0.6
        * (predictions.actual_days - predictions.actual_days.median()).abs().mean()
    )


def test_edge_case_claims_and_policies_get_valid_scores(spark, awkward_dir):
    rejections = claim_decisions.run_claim_rejection_prediction(
        spark, awkward_dir
    ).toPandas()
    durations = claim_decisions.run_claim_duration_prediction(
        spark, awkward_dir
    ).toPandas()
    lapses = lapse.run_lapse_prediction(spark, awkward_dir).toPandas()
    for predictions in (rejections, durations):
        assert sorted(predictions.claim_id) == recent_claim_ids(awkward_dir)
    assert rejections.rejection_probability.between(0, 1).all()
    assert durations.predicted_days.between(0, 1e10).all()
    assert (
        lapses.lapse_probability.between(0, 1).all() and lapses.policy_number.is_unique
    )


def test_segmentation_finds_compact_clusters_and_writes_profiles(large, tmp_path):
    overview_df = customer_360(large.policies(), large.claims(), large.premiums())
    assignments_df = segments.segment_customers(overview_df, str(tmp_path))
    customers = overview_df.join(assignments_df, "customer_id", "full").toPandas()
    log_features = np.log1p(customers[list(segments.MEASURES)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(customers)), customers.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == customers.segment).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.58 * scaled_features.size

    profiles = pd.read_parquet(tmp_path / "profiles").sort_values("segment")
    by_segment = customers.groupby("segment")
    assert list(profiles.customers) == list(by_segment.size())
    assert np.allclose(profiles.mean_total_coverage, by_segment.total_coverage.mean())


def test_injected_outlier_claim_ranks_as_most_anomalous(spark, tmp_path):
    policy_fields = {"policy_start_date": date(2020, 1, 1)}
    policies = [
        policy(time="2020-01-01", policy_number=f"P{n}", **policy_fields)
        for n in range(60)
    ]
    policies.append(policy(policy_number="fresh", policy_start_date=date(2024, 2, 28)))
    claims = [
        claim(claim_id=f"K{n}", policy_number=f"P{n}", claim_amount=20_000 + 500 * n)
        for n in range(60)
    ]
    claims.append(claim(claim_id="odd", policy_number="fresh", customer_id="stranger"))
    data_dir = write_tables(
        tmp_path, raw_policy_events=policies, raw_claim_events=claims
    )
    top_anomaly = (
        anomalies.run_claim_anomaly_scores(spark, data_dir)
        .orderBy("anomaly_rank")
        .first()
    )
    assert (top_anomaly.claim_id, top_anomaly.anomaly_rank) == ("odd", 1)


@pytest.mark.usefixtures("as_if_large")
def test_every_submitted_claim_is_ranked_by_anomaly_score(spark, awkward_dir):
    scores = anomalies.run_claim_anomaly_scores(spark, awkward_dir).toPandas()
    ranked = scores.sort_values("anomaly_rank")
    num_claims = len(query_sql_table("claim_submissions", awkward_dir))
    assert list(ranked.anomaly_rank) == list(range(1, num_claims + 1))
    assert ranked.anomaly_score.is_monotonic_decreasing and ranked.claim_id.is_unique


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_fitted_frequencies_match_claim_totals_by_product_type_and_channel(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    cells = run_claim_frequency_rating(spark, data_dir).toArrow()
    assert_matches_sql(cells.drop_columns("fitted_frequency"), "rating_cells", data_dir)
    residuals = defaultdict(float)
    for cell in cells.to_pylist():
        for level in (cell["product_type"], cell["channel"]):
            residuals[level] += (
                cell["fitted_frequency"] * cell["exposure_years"] - cell["claims"]
            )
    assert max(map(abs, residuals.values())) < 1e-8


@pytest.mark.parametrize(
    ("counts", "exposure", "fitted_counts"),
    [
        ([[1, 3], [3, 1]], [[1, 1], [1, 1]], [[2, 2], [2, 2]]),
        ([[0, 0], [3, 1]], [[1, 2], [3, 4]], [[0, 0], [3, 1]]),
        ([[5, 0], [0, 7]], [[1, 0], [0, 9]], [[5, 0], [0, 7]]),
        ([[5, 0], [0, 7]], [[1, 2], [0, 9]], [[5, 0], [0, 7]]),
        ([[0, 0], [0, 0]], [[1, 2], [3, 4]], [[0, 0], [0, 0]]),
    ],
    ids=["full", "level without claims", "unconnected", "only a limit", "no claims"],
)
def test_poisson_fit(spark, counts, exposure, fitted_counts):
    indices = [(a, b) for a, b in np.ndindex(2, 2) if exposure[a][b]]
    values = ", ".join(
        f"('{a}', '{b}', {counts[a][b]}, {exposure[a][b]}D)" for a, b in indices
    )
    cells_df = spark.sql(f"FROM VALUES {values} cells(a, b, n, years)").coalesce(1)
    fitted_rows = with_fitted_rate(cells_df, ("a", "b"), "n", "years", "rate").collect()
    actual = [cell.rate * cell.years for cell in sorted(fitted_rows)]
    assert np.allclose(actual, [fitted_counts[a][b] for a, b in indices], atol=1e-9)


def test_poisson_fit_supports_high_cardinality_second_factor(spark):
    cells_df = spark.range(120_000).selectExpr(
        "string(id % 2) AS a", "string(id div 2) AS b", "1 + id % 2 AS n", "2D AS years"
    )
    fitted_df = with_fitted_rate(cells_df, ("a", "b"), "n", "years", "rate")
    assert fitted_df.where("abs(rate * years - n) < 1e-9").count() == 120_000
