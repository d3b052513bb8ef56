"""Customer holdings: tier migration, product cross-holdings and coverage concentration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    sort_array,
    when,
)

from policylake.functions.insurance import customer_tier, is_active
from policylake.functions.utc import before
from policylake.operators.keyed import latest_event
from policylake.operators.lifecycles import get_active_policies, with_product_type
from policylake.operators.percentiles import compute_distribution
from policylake.periods import LAST_YEAR, Period
from policylake.sources.dataset import Dataset
from policylake.sources.folders import staged


def tier_migration(policies: DataFrame, period: Period = LAST_YEAR) -> DataFrame:
    """Count customers by tier at the start and end of a period. NONE means no active policy."""
    state_columns = ("event_type", "customer_id", "annual_premium")
    active_states = (
        policies.filter(before(period.end))
        .groupBy("policy_number")
        .agg(
            latest_event(*state_columns, where=before(period.start)).alias("opening"),
            latest_event(*state_columns).alias("closing"),
        )
        .selectExpr("stack(2, true, opening, false, closing) AS (at_start, state)")
        .filter(is_active("state.event_type"))
    )
    premiums = active_states.groupBy("state.customer_id").agg(
        expr("sum(IF(at_start, state.annual_premium, NULL)) AS opening"),
        expr("sum(IF(at_start, NULL, state.annual_premium)) AS closing"),
    )

    def get_tier(premium_col: str) -> Column:
        return when(isnull(premium_col), "NONE").otherwise(
            customer_tier(col(premium_col))
        )

    tier_columns = get_tier("opening").alias("from_tier"), get_tier("closing").alias(
        "to_tier"
    )
    return premiums.groupBy(*tier_columns).agg(
        count("*").alias("customers"),
        expr("sum(coalesce(closing, 0) - coalesce(opening, 0)) AS premium_change"),
    )


def product_cross_holdings(policies: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of products held by the same customer.

    Customers are first aggregated into counts per distinct basket. Pairs are generated per basket,
    so their number depends on the product range rather than the number of policies per customer.
    """
    baskets = (
        get_active_policies(policies, "customer_id", "product_code")
        .groupBy("customer_id")
        .agg(sort_array(collect_set("product_code")).alias("basket"))
        .groupBy("basket")
        .agg(count("*").alias("customers"))
    )
    # Self-pairs give each product's holder count. The outer explode adds no filter to the plan,
    # so the total customer count below can reuse the same shuffles.
    pairs = (
        baskets.selectExpr("*", "posexplode_outer(basket) AS (index, product_a)")
        .selectExpr("*", "explode(slice(basket, index + 1, size(basket))) AS product_b")
        .groupBy("product_a", "product_b")
        .agg(F.sum("customers").alias("holders_both"))
    )
    holder_count = F.max(expr("IF(product_a = product_b, holders_both, NULL)"))
    return (
        pairs.withColumn(
            "holders_a", holder_count.over(Window.partitionBy("product_a"))
        )
        .withColumn("holders_b", holder_count.over(Window.partitionBy("product_b")))
        .filter("product_a != product_b")
        .withColumn("everyone", baskets.agg(F.sum("customers")).scalar())
        .selectExpr(
            "product_a",
            "product_b",
            "holders_a",
            "holders_b",
            "holders_both",
            "double(holders_both) * everyone / (double(holders_a) * holders_b) AS lift",
        )
    )


def cover_concentration(
    policies: DataFrame, products: DataFrame, top_percents: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Compute the share of each product type's active coverage held by its largest customers.

    The number of customers in the top ``top_pct`` percent is rounded up.
    """
    active_policies = get_active_policies(
        policies, "customer_id", "product_code", "coverage_amount"
    )
    customer_coverage = staged(
        with_product_type(active_policies, products)
        .groupBy("product_type", "customer_id")
        .agg(F.sum("coverage_amount").alias("cover"))
        .drop("customer_id")
    )
    remaining_slots_sql = (
        "(population * top_pct + 99) div 100 - (population - at_or_below)"
    )
    return (
        compute_distribution(customer_coverage, ["product_type"], "cover")
        .withColumn("top_pct", explode(lit(list(top_percents))))
        .withColumn(
            "in_top", expr(f"greatest(least({remaining_slots_sql}, frequency), 0)")
        )
        .groupBy("product_type", "top_pct")
        .agg(
            expr("sum(in_top) AS customers"),
            expr("min(IF(in_top > 0, cover, NULL)) AS smallest_cover"),
            expr("sum(in_top * cover) AS total_cover"),
            expr("try_divide(sum(in_top * cover), sum(frequency * cover)) AS share"),
        )
    )


def run_cover_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage concentration among the largest customers, for reinsurance."""
    dataset = Dataset(spark, data_dir)
    return cover_concentration(dataset.policies(), dataset.products())


def run_tier_migration(
    spark: SparkSession, data_dir: str, period: Period = LAST_YEAR
) -> DataFrame:
    """Report customer migration between tiers over a period (one year by default)."""
    return tier_migration(Dataset(spark, data_dir).policies(), period)


def run_product_cross_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that customers hold together, for cross-selling."""
    return product_cross_holdings(Dataset(spark, data_dir).policies())
