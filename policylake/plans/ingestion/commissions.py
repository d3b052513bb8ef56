"""Agent commissions: an additional event type defined purely declaratively."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_subtract

from policylake.events import (
    ENVELOPE,
    DerivedColumn,
    EventType,
    Field,
    ValidationRule,
    must_be_positive,
)
from policylake.plans.ingestion.ingest import ingest_topic
from policylake.sources.dataset import Dataset

COMMISSION_BOOKED = "COMMISSION_BOOKED"

COMMISSION = EventType(
    name="commission",
    fields=(
        *ENVELOPE,
        Field("policy_number"),
        Field("customer_id"),
        Field("agent_id"),
        Field("premium_amount", "bigint"),
        Field("commission_amount", "bigint"),
        Field("memo", nullable=True),
    ),
    rules=(
        must_be_positive("commission_amount"),
        ValidationRule(
            "commission_amount cannot exceed premium_amount",
            lambda event: event["commission_amount"] > event["premium_amount"],
        ),
    ),
    derived=(
        DerivedColumn(
            "net_premium",
            "bigint",
            lambda event: try_subtract(
                event["premium_amount"], event["commission_amount"]
            ),
        ),
    ),
    main_amount="commission_amount",
)


def run_register_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the commission topic through the same pipeline as the three built-in types."""
    return ingest_topic(Dataset(spark, data_dir), COMMISSION).select(
        *COMMISSION.column_names
    )
