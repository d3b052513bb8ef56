"""Check that large batches are deduplicated while their keys stay on the executors."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from policylake.catalog import jobs, load_sql_statements
from policylake.operators import overlap
from policylake.sources import key_index
from policylake.sources.journal import JournalTable
from tests.support.compare import assert_matches_sql, collect_sorted_rows

BLOOM_FILTER_COLUMNS = {"block", "blocks", "word_0", "word_1", "word_2", "word_3"}


@pytest.fixture
def broadcast_columns(monkeypatch) -> set[str]:
    """Record the column names of every DataFrame passed to F.broadcast."""
    columns, original_broadcast = set(), broadcast

    def spy_broadcast(df):
        columns.update(df.columns)
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", spy_broadcast)
    return columns


@pytest.fixture
def every_batch_large(monkeypatch):
    monkeypatch.setattr(overlap, "MAX_BROADCAST_KEYS", 0, raising=False)


@pytest.fixture
def table(spark, tmp_path) -> JournalTable:
    return JournalTable(
        spark, f"{tmp_path}/table", "id bigint, row bigint", ["id"], serial="row"
    )


def compute_totals(table: JournalTable) -> tuple[int, ...]:
    count_exprs = "count(*)", "count(DISTINCT id)", "count(DISTINCT row)"
    return tuple(table.read().selectExpr(*count_exprs).first())


def test_large_batch_uses_shuffle_join_with_similar_sized_history(
    spark, table, broadcast_columns
):
    table.append_new(spark.range(260_000))
    table.append_new(spark.range(200_000, 300_000))
    assert compute_totals(table) == (300_000,) * 3
    assert not broadcast_columns


def test_much_larger_history_uses_bloom_filter_and_file_pruning(
    spark, table, broadcast_columns, every_batch_large, monkeypatch
):
    monkeypatch.setattr(key_index, "KEYS_PER_BUCKET", 100)
    table.append_new(spark.range(1_500))
    batch_df = spark.range(1_498, 1_520)
    candidates_df = key_index.BatchKeys(batch_df, 22).stored_in(
        table._located(table._state().segments)
    )
    assert 1 <= len(candidates_df.inputFiles()) <= 3 and {(1_498,), (1_499,)} <= set(
        collect_sorted_rows(candidates_df)
    )
    table.append_new(batch_df)
    assert compute_totals(table) == (1_520,) * 3
    assert broadcast_columns == BLOOM_FILTER_COLUMNS


def test_large_batch_is_deduplicated_after_commit_conflict(
    spark, table, broadcast_columns, monkeypatch
):
    concurrent_batches = [spark.range(30_000, 90_000)]
    original_publish = JournalTable._publish

    def publish_with_conflict(*args):
        if concurrent_batches:
            table.append_new(concurrent_batches.pop().withColumn("row", col("id")))
        return original_publish(*args)

    monkeypatch.setattr(JournalTable, "_publish", publish_with_conflict)
    batch_id = table.append_new(spark.range(60_000).withColumn("row", col("id")))
    assert (
        compute_totals(table) == (90_000,) * 3
        and table.added(batch_id, batch_id).count() == 30_000
    )
    assert not broadcast_columns


@pytest.mark.parametrize(
    "name",
    [
        "ingest_concurrent_writers",
        "compact_store",
        "serve_live_reports",
        "replay_topics_from_start",
        "ingest_progress_monitor",
        "stream_ingest",
        "stream_commission_clawbacks",
        "stream_ingest_restart",
        "stream_late_events_fresh_views",
    ],
)
def test_job_does_not_broadcast_large_batch_keys(
    spark, sample_dir, name, broadcast_columns, every_batch_large
):
    result = jobs()[name](spark, sample_dir).toArrow()
    assert len(result) and broadcast_columns <= BLOOM_FILTER_COLUMNS
    if name in load_sql_statements():
        assert_matches_sql(result, name, sample_dir)
