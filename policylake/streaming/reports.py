"""Incrementally maintained report tables that share their definitions with the batch reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull

from policylake.concurrency import run_concurrently
from policylake.events import EVENT_TYPES, POLICY
from policylake.functions.insurance import is_active
from policylake.operators.keyed import EVENT_ORDER, latest_event
from policylake.plans.dashboards import reports
from policylake.sources.dataset import Dataset
from policylake.sources.folders import cached
from policylake.streaming.feeds import read_event_stream
from policylake.streaming.maintained import MaterializedTable


class PolicyStatuses(MaterializedTable):
    """The latest event for each policy. Out-of-order events never overwrite newer ones."""

    schema = (
        "policy_number string, customer_id string, product_code string, channel string,"
        " current_status string, coverage_amount bigint, annual_premium bigint,"
        " last_event_at timestamp, last_event_id string"
    )
    key = ("policy_number",)

    def changes(self, policies: DataFrame) -> DataFrame:
        return reports.get_policy_statuses(policies)


class DailyNewPolicies(MaterializedTable):
    """Daily new-business totals. Each event updates its event date, however late it arrives."""

    schema = (
        "report_date timestamp, product_code string, product_type string, channel string,"
        " new_policies bigint, total_coverage bigint, total_premium bigint,"
        " avg_premium decimal(20,0)"
    )
    key = ("report_date", "product_code", "channel")

    def changes(self, policies: DataFrame, products: DataFrame) -> DataFrame:
        return reports.daily_new_policies(policies, products)


class CustomerOverview(MaterializedTable):
    """The customer 360 table, built from policy, claim and premium event streams.

    Min and max dates cannot be retracted incrementally when a policy ends or changes owner.
    Instead, a ledger stores each customer's active policies, plus one row with a null policy number
    for the claim and lapse-risk counts, and each batch re-aggregates the affected customers from
    it. A second table, keyed by policy, is used to look up a changed policy's previous owner.
    """

    schema = (
        "customer_id string, total_policies bigint, total_coverage bigint,"
        " total_annual_premium bigint, first_policy_date timestamp, latest_policy_date timestamp,"
        " claim_count bigint, lapse_risk_count bigint, customer_tier string"
    )
    key = ("customer_id",)

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._ledger = self._own_table(
            "ledger",
            "customer_id string, policy_number string, event_timestamp timestamp,"
            " coverage_amount bigint, annual_premium bigint,"
            " claim_count bigint, lapse_risk_count bigint",
            key=("customer_id", "policy_number"),
            bucket_by=("customer_id",),
        )
        self._owners = self._own_table(
            "owners", "policy_number string, customer_id string", key=("policy_number",)
        )

    def changes(
        self, policies: DataFrame, claims: DataFrame, premiums: DataFrame
    ) -> DataFrame:
        policy_columns = ("event_type", *reports.HOLDING_COLUMNS)
        count_increments = (
            reports.get_customer_count_increments(claims, premiums)
            .filter("claim_count > 0 OR lapse_risk_count > 0")
            .withColumnRenamed("customer_id", "counted_for")
        )
        return (
            policies.select("policy_number", *EVENT_ORDER, *policy_columns)
            .unionByName(count_increments, allowMissingColumns=True)
            .groupBy("policy_number", "counted_for")
            .agg(
                latest_event(*policy_columns).alias("latest"),
                F.sum("claim_count").alias("claim_count"),
                F.sum("lapse_risk_count").alias("lapse_risk_count"),
            )
            .select("*", "latest.*")
            .withColumn("customer_id", coalesce("customer_id", "counted_for"))
            .drop("latest", "counted_for", "event_id")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        owners = batch_df.filter("policy_number IS NOT NULL").select(
            "policy_number", "customer_id"
        )
        ledger_entries = batch_df.filter(isnull("policy_number") | is_active()).drop(
            "event_type"
        )
        with cached(
            self._owners.read(batch_id, matching=owners.select("policy_number"))
        ) as previous_owners:
            writes = [
                partial(self._owners.upsert, owners, batch_id),
                partial(
                    self._ledger.upsert,
                    ledger_entries,
                    batch_id,
                    replacing=previous_owners,
                ),
            ]
            run_concurrently(self.spark, writes)
            affected_ids = (
                batch_df.select("customer_id")
                .union(previous_owners.select("customer_id"))
                .distinct()
            )
            overview = reports.build_customer_overview(
                self._ledger.read(batch_id + 1, matching=affected_ids)
            )
            self.table.upsert(overview, batch_id, replacing=affected_ids)


def run_stream_policy_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current policy status table from streaming events."""
    return PolicyStatuses.built_from(
        read_event_stream(Dataset(spark, data_dir), POLICY)
    )


def run_stream_daily_new_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily new-business totals from streaming policy events."""
    dataset = Dataset(spark, data_dir)
    return DailyNewPolicies.built_from(
        read_event_stream(dataset, POLICY), dataset.products()
    )


def run_stream_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer overview from three streams, retracting ended and transferred policies."""
    dataset = Dataset(spark, data_dir)
    return CustomerOverview.built_from(
        *(read_event_stream(dataset, event_type) for event_type in EVENT_TYPES)
    )
