"""Training, persistence and evaluation helpers for the linear models.

Each model directory stores the fitted pipeline in ``model`` and its holdout metrics in ``quality``.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor

_log = logging.getLogger(__name__)

_NUM_HASH_FEATURES = 512
_SCORE_BINS = 10_000


def to_select_exprs(features: Mapping[str, str]) -> list[str]:
    """Convert a mapping of feature name to SQL into aliased select expressions."""
    return [f"{sql} AS {name}" for name, sql in features.items()]


def build_classifier(penalty: float) -> LogisticRegression:
    return LogisticRegression(regParam=penalty, tol=1e-4, weightCol="weight")


def fit_and_save(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    estimator: Estimator,
    model_dir: str,
) -> None:
    """Fit and save a pipeline that predicts ``label`` from numeric and string features.

    Feature hashing allows the model to score unseen categories.
    """
    # Add one low-weight, featureless example per class as a weak prior. This keeps the fit defined
    # for a new portfolio that has no history yet or only one class.
    prior_df = train_df.sparkSession.sql(
        "SELECT explode(array(0D, 1D)) AS label, 0.001D AS weight"
    )
    weighted_df = train_df.selectExpr(
        *feature_cols, "double(label)", "1D AS weight"
    ).unionByName(prior_df, allowMissingColumns=True)
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    Pipeline(stages=[hasher, estimator]).fit(weighted_df).save(f"{model_dir}/model")


def score(df: DataFrame, model_dir: str) -> DataFrame:
    """Score ``df`` with a saved model. For classifiers, ``probability`` is P(label = 1)."""
    scored_df = PipelineModel.load(f"{model_dir}/model").transform(df)
    if "probability" in scored_df.columns:
        return scored_df.withColumn("probability", vector_to_array("probability")[1])
    return scored_df


def compute_classification_metrics(
    scored_df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with calibration, Brier score and ROC AUC, ignoring unlabelled rows."""
    bins_df = (
        scored_df.filter(col(label_col).isNotNull())
        .groupBy(floor(col(probability_col) * _SCORE_BINS).alias("bin"))
        .agg(
            expr(f"double(count_if({label_col})) AS hits"),
            expr(f"double(count_if(NOT {label_col})) AS misses"),
            expr(f"sum({probability_col}) AS expected"),
            expr(f"sum(pow({probability_col} - int({label_col}), 2)) AS squared_error"),
        )
    )
    # AUC is the fraction of positive-negative pairs in which the positive scores higher.
    # Ties count as half.
    concordant_pairs_sql = """aggregate(
        sort_array(collect_list(struct(bin, hits, misses))), (0D AS pairs, 0D AS lower),
        (seen, b) -> (seen.pairs + b.hits * (seen.lower + b.misses / 2) AS pairs,
                      seen.lower + b.misses AS lower)).pairs"""
    return bins_df.selectExpr(
        "bigint(coalesce(sum(hits + misses), 0)) AS cases",
        "sum(hits) / sum(hits + misses) AS observed_share",
        "sum(expected) / sum(hits + misses) AS mean_probability",
        "sum(squared_error) / sum(hits + misses) AS brier_score",
        f"try_divide({concordant_pairs_sql}, sum(hits) * sum(misses)) AS roc_auc",
    )


def write_metrics(metrics_df: DataFrame, model_dir: str) -> None:
    """Write a single-row metrics report to the model directory as JSON."""
    metrics_df.write.json(f"{model_dir}/quality", ignoreNullFields=False)
    _log.info("held-out quality written to %s/quality", model_dir)
