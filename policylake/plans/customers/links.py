"""Graph analysis of customers linked by owning, paying for or claiming on the same policy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from policylake import codes
from policylake.functions.insurance import is_event_type
from policylake.operators.graph import find_connected_components, find_nearest_origins
from policylake.operators.skew import salted_join
from policylake.sources.dataset import Dataset
from policylake.sources.folders import staged


def _build_memberships(events: DataFrame) -> DataFrame:
    return staged(
        events.selectExpr("customer_id AS member", "policy_number AS hub").distinct()
    )


def find_linked_customer_groups(events: DataFrame) -> DataFrame:
    """Return each customer's connected component with its customer and policy counts.

    ``group_id`` is the smallest customer ID in the component.
    """
    memberships = _build_memberships(events)
    # Assign each policy to a single customer to avoid double counting in the group totals.
    policy_assignments = memberships.groupBy("hub").agg(F.min("member").alias("member"))
    customers = staged(
        policy_assignments.selectExpr(
            "member", "1 AS policies", "string(NULL) AS leader"
        )
        .union(
            find_connected_components(memberships).selectExpr("member", "0", "leader")
        )
        .groupBy(col("member").alias("customer_id"))
        .agg(F.max("leader").alias("leader"), F.sum("policies").alias("policies"))
        .withColumn("leader", coalesce("leader", "customer_id"))
    )
    groups = customers.groupBy("leader").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("policies").alias("group_policies"),
    )
    return salted_join(customers, groups, ["leader"]).select(
        "customer_id", "group_id", "group_size", "group_policies"
    )


def compute_fraud_link_distance(events: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute hop counts to the nearest customer with a claim rejected as suspected fraud."""
    suspects = claims.filter(
        is_event_type(codes.CLAIM_REJECTED)
        & (col("rejection_reason") == codes.FRAUD_SUSPECTED)
    ).selectExpr("customer_id AS member")
    return find_nearest_origins(_build_memberships(events), suspects).toDF(
        "customer_id", "hops", "nearest_suspect"
    )


def run_linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers connected through shared policies."""
    return find_linked_customer_groups(Dataset(spark, data_dir).all_events())


def run_fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's shortest distance to a fraud suspect through shared policies."""
    dataset = Dataset(spark, data_dir)
    return compute_fraud_link_distance(dataset.all_events(), dataset.claims())
