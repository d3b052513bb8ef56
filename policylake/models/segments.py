"""Segment customers by coverage, premium, claims and lapse risk, beyond the fixed premium tiers."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit

from policylake.concurrency import run_concurrently
from policylake.plans.dashboards.reports import customer_360
from policylake.sources.dataset import Dataset
from policylake.sources.folders import staged, work_folder

MEASURES = (
    "total_policies",
    "total_coverage",
    "total_annual_premium",
    "claim_count",
    "lapse_risk_count",
)
# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def segment_customers(
    customer_overview: DataFrame, folder: str, num_segments: int = 5
) -> DataFrame:
    """Cluster the customer 360 by k-means on the standardised logarithms of its measures.

    Each segment's size and mean measures are written to ``profiles`` in the folder.
    """
    customers = staged(customer_overview.select("customer_id", *MEASURES))
    log_exprs = [f"log1p(greatest({name}, 0))" for name in MEASURES]
    customer_count, *moments = customers.selectExpr(
        "count(*)", *(f"array(avg({expr}), stddev_pop({expr}))" for expr in log_exprs)
    ).first()
    assignments = customers.withColumn("segment", lit(0))
    if customer_count:
        scaled_features = [
            (F.expr(expr) - mean) / stddev if stddev > 1e-12 else lit(0.0)
            for expr, (mean, stddev) in zip(log_exprs, moments)
        ]
        features = customers.withColumn(
            "features", array_to_vector(array(*scaled_features))
        )
        k_means = KMeans(k=num_segments, maxIter=60, tol=0.005, predictionCol="segment")
        fit_tasks = [
            partial(k_means.fit, features, {k_means.seed: seed}) for seed in _SEEDS
        ]
        models = run_concurrently(customer_overview.sparkSession, fit_tasks)
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features)
    assignments.groupBy("segment").agg(
        count("*").alias("customers"),
        *(avg(name).alias(f"mean_{name}") for name in MEASURES),
    ).write.parquet(f"{folder}/profiles")
    return assignments.select("customer_id", "segment")


def run_customer_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign each customer with an active policy to one of five segments."""
    data = Dataset(spark, data_dir)
    customer_overview = customer_360(data.policies(), data.claims(), data.premiums())
    return segment_customers(
        customer_overview, model_dir or work_folder(spark, "segments")
    )
