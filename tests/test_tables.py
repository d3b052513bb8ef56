"""Tests for the upsert table, the report refresh built on it, and the shared staging directory."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ArithmeticException

from policylake.functions.utc import before
from policylake.plans.dashboards.refresh import StoredClaimAnalysis
from policylake.plans.dashboards.reports import monthly_claim_analysis
from policylake.sources.dataset import Dataset
from policylake.sources.folders import (
    delete_staged_tables,
    staged,
    work_folder,
    work_scope,
)
from policylake.sources.tables import UpsertTable
from tests.support.compare import collect_sorted_rows
from tests.support.tables import at, claim, write_tables
from tests.test_plans import explain_plan, get_scan_details


@pytest.fixture
def table(spark, tmp_path) -> UpsertTable:
    return UpsertTable(
        spark, str(tmp_path), "name string, size int", ["name"], snapshot_every=3
    )


@pytest.fixture
def values(spark):
    return lambda rows_sql: spark.sql(
        f"SELECT string(n) AS name, size FROM VALUES {rows_sql} t(n, size)"
    )


def test_upserts_update_and_delete_rows_across_snapshot(table, values):
    table.upsert(values("('a', 1), ('b', 1), (NULL, 1)"), 0)
    table.upsert(values("(NULL, 2), ('c', 2)"), 1)
    table.upsert(values("('a', 3)"), 2, replacing=values("('a', 0), ('b', 0)"))
    table.upsert(values("('d', 4)"), 3, replacing=values("('c', 0)"))
    table.upsert(values("('b', 5)"), 4)
    assert dict(collect_sorted_rows(table.read(before=3))) == {"a": 3, "c": 2, None: 2}
    assert dict(collect_sorted_rows(table.read())) == {"a": 3, "b": 5, "d": 4, None: 2}
    scanned_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert scanned_dirs == {"version=3", "version=4"}


def test_version_commit_is_atomic_and_idempotent(table, values):
    table.upsert(values("('a', 1)"), 0)
    with pytest.raises(ArithmeticException):
        table.upsert(
            values("('a', 1), ('b', 0)").selectExpr("name", "int(2 / size) AS size"), 1
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.upsert(values("('a', 2), ('b', 2)"), 1)
    table.upsert(values("('a', 9)"), 1)
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 2)]


def test_versions_are_compacted_in_tiers_and_expire_after_one_cycle(
    spark, tmp_path, values
):
    table = UpsertTable(
        spark, str(tmp_path), "name string, size int", ["name"], snapshot_every=2
    )
    for version in range(7):
        deletes_df = values("('k0', 0)") if version == 5 else None
        table.upsert(
            values(f"('k{version}', {version}), ('all', {version})"),
            version,
            deletes_df,
        )
    assert dict(collect_sorted_rows(table.read())) == {"all": 6} | {
        f"k{n}": n for n in range(1, 7)
    }
    scanned_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert scanned_dirs == {"version=4", "version=6"}
    assert table.versions() == [4, 5, 6]


def test_key_lookup_reads_only_matching_bucket(spark, table, values):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table.upsert(
        session.range(5_000).selectExpr("string(id) AS name", "int(id) AS size"), 0
    )
    result_df = table.read(matching=values("('77', 0)").select("name"))
    (bucket,) = map(
        int,
        re.findall(
            r"EqualTo\(bucket,(\d+)", get_scan_details(result_df, "PushedFilters")
        ),
    )
    buckets_per_file = [
        pq.read_table(f)["bucket"].to_pylist()
        for f in Path(table.path).glob("*/*.parquet")
    ]
    assert (
        len(buckets_per_file) == 8
        and sum(buckets[0] <= bucket <= buckets[-1] for buckets in buckets_per_file)
        <= 2
    )
    assert "BroadcastHashJoin" in explain_plan(result_df) and collect_sorted_rows(
        result_df
    ) == [("77", 77)]


def test_mid_batch_refresh_does_not_lose_events(spark, tmp_path):
    events = [
        claim(time=f"2024-0{1 + n % 3}-01", ingested_at=at("2024-05-01"))
        for n in range(9)
    ]
    data_dir = write_tables(
        tmp_path / "tables", raw_claim_events=[claim(time="2023-01-01"), *events]
    )
    claims_df = Dataset(spark, data_dir).claims()
    report = StoredClaimAnalysis(spark, f"{tmp_path}/report")
    report.refresh(
        claims_df.filter(f"id <= {events[1]['id']} OR year(ingested_at) < 2024")
    )
    report.refresh(claims_df)
    assert collect_sorted_rows(
        report.read().drop("refresh_action")
    ) == collect_sorted_rows(monthly_claim_analysis(claims_df))
    assert [row[-1] for row in collect_sorted_rows(report.read())] == [
        "kept",
        "updated",
        "updated",
        "inserted",
    ]


def test_job_cleans_up_only_its_own_staged_tables(spark):
    def first_file_exists(files: list[str]) -> bool:
        return Path(files[0].removeprefix("file:")).exists()

    unscoped_df = staged(spark.range(3))
    with work_scope(spark):
        scoped_df = staged(spark.range(3))
    assert first_file_exists(unscoped_df.inputFiles()) and not first_file_exists(
        scoped_df.inputFiles()
    )
    delete_staged_tables(unscoped_df)
    assert not first_file_exists(unscoped_df.inputFiles())


def test_incremental_refresh_is_idempotent_and_matches_full_rebuild(
    spark, awkward_dir, tmp_path
):
    claims_df = Dataset(spark, awkward_dir).claims()
    report = StoredClaimAnalysis(spark, str(tmp_path))
    for cutoff_date in (
        date(2023, 1, 1),
        date(2024, 7, 1),
        date(2100, 1, 1),
        date(2100, 1, 1),
    ):
        report.refresh(claims_df.filter(before(cutoff_date, "ingested_at")))
    assert collect_sorted_rows(
        report.read().drop("refresh_action")
    ) == collect_sorted_rows(monthly_claim_analysis(claims_df))
    assert collect_sorted_rows(report.read().select("refresh_action").distinct()) == [
        ("kept",)
    ]


def test_staged_tables_use_configured_checkpoint_dir(spark):
    files = staged(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_work_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "anything")
