"""Incremental refresh of the materialized monthly claim report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, when

from policylake.events import CLAIM
from policylake.functions.utc import before
from policylake.plans.dashboards.reports import (
    compute_claim_metrics,
    aggregate_claim_totals,
)
from policylake.sources.dataset import Dataset
from policylake.sources.folders import cached, work_folder
from policylake.sources.store import EventStore
from policylake.sources.tables import UpsertTable

FIRST_LOAD_UNTIL = date(2024, 10, 1)

_GROUP_COLUMNS = ("report_month", "claim_type")
_SUM_COLUMNS = (
    "total_claims",
    "approved_claims",
    "rejected_claims",
    "total_paid_amount",
    "process_days",
    "ratios",
    "ratio_points",
)
_COUNTER_COLUMNS = (
    *_SUM_COLUMNS,
    *(f"open_{name}" for name in _SUM_COLUMNS),
    "claims_before",
)
_SCHEMA = (
    f"report_month timestamp, claim_type string, {', '.join(f'{n} bigint' for n in _COUNTER_COLUMNS)},"
    " open_micros bigint, last_refresh int"
)


class StoredClaimAnalysis:
    """Materialized claim report. Stores exact sums and rounds on read to match a full rebuild."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, path, _SCHEMA, _GROUP_COLUMNS)

    def refresh(self, claims: DataFrame, clock: str = "ingested_at") -> None:
        """Merge rows that arrived since the last refresh, regardless of their report month.

        Rows must arrive in ``clock`` order. Rows at the high watermark may be a partial batch, so
        their contribution to each sum is tracked in ``open_*`` and recomputed on the next refresh.
        """
        version = self._last_refresh() + 1
        if (previous_watermark := self._open_micros()) is not None:
            claims = claims.filter(f"{clock} >= timestamp_micros({previous_watermark})")
        micros = expr(f"unix_micros({clock})")
        (watermark,) = claims.agg(F.max(micros)).first()
        with cached(
            aggregate_claim_totals(
                claims.withColumn("open", micros == watermark), "open"
            )
        ) as deltas:
            finalized_totals = self._table.read(
                matching=deltas.select(*_GROUP_COLUMNS)
            ).selectExpr(
                *_GROUP_COLUMNS,
                *(f"{name} - open_{name} AS {name}" for name in _SUM_COLUMNS),
                "total_claims AS claims_before",
            )
            merged = (
                deltas.selectExpr(
                    "*",
                    *(f"IF(open, {name}, 0) AS open_{name}" for name in _SUM_COLUMNS),
                )
                .unionByName(finalized_totals, allowMissingColumns=True)
                .groupBy(*_GROUP_COLUMNS)
                .agg(
                    *(F.sum(name).alias(name) for name in _COUNTER_COLUMNS),
                    lit(watermark).cast("long").alias("open_micros"),
                    lit(version).alias("last_refresh"),
                )
            )
            self._table.upsert(merged, version)

    def refresh_from(self, store: EventStore) -> None:
        """Refresh from a store using batch numbers, which stay ordered with concurrent writers."""
        batches = store.table(CLAIM).added(first=self._open_micros() or 0)
        self.refresh(batches, clock="timestamp_micros(batch)")

    def read(self) -> DataFrame:
        """Return the report, marking each row as inserted, updated or kept by the last refresh."""
        is_unchanged = (
            f"last_refresh < {self._last_refresh()} OR total_claims = claims_before"
        )
        action = when(expr(is_unchanged), "kept").when(
            isnull("claims_before"), "inserted"
        )
        totals = self._table.read().withColumn(
            "refresh_action", action.otherwise("updated")
        )
        return compute_claim_metrics(totals, "refresh_action")

    def _open_micros(self) -> int | None:
        return self._table.read().agg(F.max("open_micros")).first()[0]

    def _last_refresh(self) -> int:
        return max(self._table.versions(), default=-1)


def run_refresh_claim_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the claim report from an initial load, then merge all events ingested later."""
    claims = Dataset(spark, data_dir).claims()
    report = StoredClaimAnalysis(spark, work_folder(spark, "claim-analysis"))
    report.refresh(claims.filter(before(FIRST_LOAD_UNTIL, "ingested_at")))
    report.refresh(claims)
    return report.read()
