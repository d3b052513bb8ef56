"""Approximate distinct counts, quantiles and hot keys from fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from policylake import codes
from policylake.events import EVENT_TYPES
from policylake.functions.insurance import is_event_type
from policylake.functions.utc import utc_month
from policylake.operators.validation import matches_topic
from policylake.sources.dataset import Dataset
from policylake.sources.folders import work_folder

# 2**14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# This size keeps the rank error of a quantile within 0.07% at 99% confidence.
_KLL_SIZE = 4096
# This many counters bounds the error in a key's count at 0.05% of all rows.
_KEY_COUNTERS = 4096

_SUMMARY_SCHEMA = "month date, events bigint, customers binary, policies binary"


def write_activity_summaries(events: DataFrame, summary_dir: str) -> None:
    """Write one row per month, with HyperLogLog sketches of its customers and policies."""
    # Hash the ids first because the sketch ignores empty strings.
    events.groupBy(utc_month().alias("month")).agg(
        count("*").alias("events"),
        hll_sketch_agg(xxhash64("customer_id"), _HLL_LOG_REGISTERS).alias("customers"),
        hll_sketch_agg(xxhash64("policy_number"), _HLL_LOG_REGISTERS).alias("policies"),
    ).write.parquet(summary_dir)


def approx_active_customers(spark: SparkSession, summary_dir: str) -> DataFrame:
    """Estimate monthly, yearly and overall distinct customers and policies from stored sketches."""
    summaries = spark.read.schema(_SUMMARY_SCHEMA).parquet(summary_dir)
    month = date_format("month", "yyyy-MM")
    year = date_format("month", "yyyy")
    return (
        summaries.withColumn("period", explode(array(month, year, lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
            hll_sketch_estimate(hll_union_agg("policies")).alias("approx_policies"),
        )
    )


def approx_claim_quantiles(
    claims: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate quantiles of submitted amounts and days to decision for each claim type."""
    submitted = is_event_type(codes.CLAIM_SUBMITTED)
    measures = claims.filter(
        is_event_type(codes.CLAIM_SUBMITTED, *codes.CLAIM_DECISIONS)
    ).select(
        "claim_type",
        when(submitted, "claim_amount").otherwise("days_to_process").alias("measure"),
        when(submitted, col("claim_amount"))
        .otherwise(col("days_to_process"))
        .alias("value"),
    )
    # Unlike percentile_approx, the KLL sketch does not convert 64-bit values to doubles.
    sketches = measures.groupBy("claim_type", "measure").agg(
        count("*").alias("n"),
        expr(f"kll_sketch_agg_bigint(value, {_KLL_SIZE}) AS sketch"),
    )
    map_entries = [
        f"{p}, kll_sketch_get_quantile_bigint(sketch, {p / 100}D)" for p in percentiles
    ]
    quantiles = sketches.selectExpr(
        "*", f"explode(map({', '.join(map_entries)})) AS (pct, value)"
    )
    return quantiles.selectExpr(
        "claim_type", "measure", "pct", "n", "value AS approx_value"
    )


def approx_hot_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find keys that account for roughly ``min_share`` or more of a topic's keyed deliveries.

    The reporting threshold is 75% of ``min_share``, so sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    top_k = int(1 / threshold) + 1
    max_items_tracked = max(_KEY_COUNTERS, 30 * top_k)
    top_keys = (
        messages.filter(matches_topic(*EVENT_TYPES) & col("msg_key").isNotNull())
        .groupBy("topic")
        .agg(
            count("*").alias("topic_rows"),
            expr(
                f"approx_top_k(hex(msg_key), {top_k}, {max_items_tracked}) AS frequent"
            ),
        )
    )
    return (
        top_keys.selectExpr("topic", "topic_rows", "inline(frequent)")
        .filter(col("count") >= col("topic_rows") * threshold)
        .selectExpr(
            "topic", "unhex(item) AS msg_key", "topic_rows", "count AS approx_rows"
        )
    )


def run_approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and policies per month, per year and overall."""
    summary_dir = work_folder(spark, "activity")
    write_activity_summaries(Dataset(spark, data_dir).all_events(), summary_dir)
    return approx_active_customers(spark, summary_dir)


def run_approx_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of claim amount and processing time per claim type."""
    return approx_claim_quantiles(Dataset(spark, data_dir).claims())


def run_approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each topic's hot message keys without counting every key."""
    return approx_hot_keys(Dataset(spark, data_dir).messages())
