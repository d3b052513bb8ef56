"""Claim development triangles and chain-ladder reserve estimates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from policylake import codes
from policylake.functions.insurance import is_event_type
from policylake.functions.utc import before, month_offset, utc_quarter
from policylake.operators.keyed import earliest_event
from policylake.periods import LAST_THREE_YEARS, Period, month_start
from policylake.sources.dataset import Dataset


def claim_development_triangle(
    claims: DataFrame, period: Period = LAST_THREE_YEARS
) -> DataFrame:
    """Aggregate payments by claim type, submission quarter and development quarter.

    Payments dated before the claim's submission quarter are assigned to development quarter 0.
    """
    first_quarter = month_start(period.start, -((period.start.month - 1) % 3))
    quarters = range((Period(first_quarter, period.end).months + 2) // 3)
    paid = when(is_event_type(codes.CLAIM_PAID), col("approved_amount")).otherwise(0)
    events = claims.filter(
        is_event_type(codes.CLAIM_SUBMITTED, codes.CLAIM_PAID) & before(period.end)
    )
    submission = earliest_event(
        "claim_type", "quarter", where=is_event_type(codes.CLAIM_SUBMITTED)
    )
    # Compute each claim's cumulative payments at every quarter end in one aggregation, to avoid
    # joining payments back to their submissions.
    per_claim = (
        events.withColumns(
            {"paid": paid, "quarter": floor(month_offset(first_quarter) / 3)}
        )
        .groupBy("claim_id")
        .agg(
            submission.alias("submission"),
            *(
                expr(f"sum(IF(quarter <= {q}, paid, 0)) AS paid_by_{q}")
                for q in quarters
            ),
        )
        .selectExpr("*", "submission.*")
    )
    per_origin = (
        per_claim.filter(period.holds())
        .groupBy("claim_type", utc_quarter().alias("origin_quarter"), "quarter")
        .agg(
            count("*").alias("claims"),
            expr(
                f"array({', '.join(f'sum(paid_by_{q})' for q in quarters)}) AS paid_by"
            ),
        )
        .withColumn(
            "paid_by", expr(f"slice(paid_by, int(quarter) + 1, {len(quarters)})")
        )
    )
    cells = per_origin.selectExpr(
        "*", "posexplode(paid_by) AS (development, cumulative_paid)"
    )
    return cells.selectExpr(
        "claim_type",
        "origin_quarter",
        "development",
        "claims",
        "cumulative_paid - coalesce(get(paid_by, development - 1), 0) AS paid",
        "cumulative_paid",
    )


def chain_ladder(triangle: DataFrame) -> DataFrame:
    """Project ultimate losses and reserves using development factors from older origin quarters."""
    origin_window = Window.partitionBy("claim_type", "origin_quarter").orderBy(
        "development"
    )
    cells = triangle.withColumn(
        "next_paid", lead("cumulative_paid").over(origin_window)
    )
    has_next = col("next_paid").isNotNull()
    link_ratio = try_divide(
        F.sum("next_paid"), F.sum(when(has_next, col("cumulative_paid")))
    )
    development_factors = cells.groupBy("claim_type", "development").agg(
        coalesce(link_ratio, lit(1.0)).alias("factor"),
        # At most one origin quarter has this as its latest development quarter.
        F.max(when(~has_next, struct("origin_quarter", "cumulative_paid"))).alias(
            "latest"
        ),
    )
    remaining_window = Window.partitionBy("claim_type").orderBy(desc("development"))
    return (
        development_factors.withColumn(
            "factors", collect_list("factor").over(remaining_window)
        )
        .filter("latest IS NOT NULL")
        .selectExpr(
            "claim_type",
            "latest.origin_quarter",
            "latest.cumulative_paid AS paid_to_date",
            "aggregate(reverse(factors), double(latest.cumulative_paid), (paid, f) -> paid * f)"
            " AS ultimate",
        )
        .withColumn("reserve", expr("ultimate - paid_to_date"))
    )


def run_claim_development_triangle(
    spark: SparkSession, data_dir: str, period: Period = LAST_THREE_YEARS
) -> DataFrame:
    """Aggregate claim payments by submission quarter and development quarter."""
    return claim_development_triangle(Dataset(spark, data_dir).claims(), period)


def run_claim_reserve_estimate(
    spark: SparkSession, data_dir: str, period: Period = LAST_THREE_YEARS
) -> DataFrame:
    """Estimate reserves for submitted claims using the chain-ladder method."""
    return chain_ladder(
        claim_development_triangle(Dataset(spark, data_dir).claims(), period)
    )
