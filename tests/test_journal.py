"""Test journal table file pruning, crash recovery, concurrent writes and compaction."""

import shutil
from functools import partial
from pathlib import Path

import pytest

from policylake.concurrency import run_concurrently
from policylake.plans.ingestion.compaction import run_compact_store
from policylake.sources import folders, journal, key_index
from policylake.sources.journal import JournalTable
from policylake.sources.key_index import BatchKeys
from policylake.streaming.runtime import start_foreach_batch
from tests.support.compare import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path) -> JournalTable:
    schema = "id bigint, name bigint, year int"
    layout = {"folder_by": "year", "sort_by": ["name"]}
    return JournalTable(
        spark, f"{tmp_path}/table", schema, ["name"], serial="id", **layout
    )


@pytest.fixture
def names(spark):
    return lambda *range_args: spark.range(*range_args).selectExpr(
        "id AS name", "int(id % 2) AS year"
    )


def read_stored_values(table: JournalTable) -> list[int]:
    ids, values, _ = zip(*collect_sorted_rows(table.read()))
    assert len(set(ids)) == len(ids)
    return sorted(values)


def test_append_reads_only_relevant_key_buckets_and_no_data_files(
    table, names, monkeypatch
):
    monkeypatch.setattr(key_index, "KEYS_PER_BUCKET", 100)
    table.append_new(names(1_500))
    input_files = []
    original_write = JournalTable._write

    def spy_write(self, df, *args):
        input_files.append(df.inputFiles())
        original_write(self, df, *args)

    monkeypatch.setattr(JournalTable, "_write", spy_write)
    batch_id = table.append_new(names(1_498, 1_520))
    table.append_new(names(1_520, 1_530))
    assert 1 <= len(input_files[0]) <= 3 and all(
        "/_keys/ids/bucket=" in file for file in input_files[0]
    )
    assert len(input_files[1]) <= 1 and read_stored_values(table) == list(range(1_530))
    assert all(
        f"/batch={batch_id}/" in file
        for file in table.added(batch_id, batch_id).inputFiles()
    )


def test_repeated_appends_keep_segment_count_low_and_serials_dense(table, names):
    for start in range(7):
        table.append_new(names(start, start + 2))
    assert table.append_new(names(8)) is None and read_stored_values(table) == list(
        range(8)
    )
    assert len(table._state().segments) <= 4 and table._state().last_serial == 14


def test_serials_are_unique_across_tasks(table, names, monkeypatch):
    monkeypatch.setattr(journal, "_MAX_ROWS_PER_TASK", 10)
    table.append_new(names(50))
    table.append_new(names(40, 90).union(names(60)), first_by=["year"])
    assert read_stored_values(table) == list(range(90))


def test_append_rolls_back_when_key_index_write_fails(table, names, monkeypatch):
    table.append_new(names(3))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BatchKeys, "write_segment", lambda *args: 1 / 0)
        table.append_new(names(6))
    assert read_stored_values(table) == [0, 1, 2] and not list(
        Path(table.path).glob(".draft*")
    )
    table.append_new(names(6))
    assert read_stored_values(table) == list(range(6))


def test_append_deduplicates_after_commit_conflict(table, names, monkeypatch):
    concurrent_batches = [names(30, 32), None, names(4, 6), None, None, names(2)]
    original_publish = folders.Draft.publish

    def publish_with_conflict(draft, target):
        if concurrent_batches and (df := concurrent_batches.pop()):
            table.append_new(df)
        return original_publish(draft, target)

    monkeypatch.setattr(folders.Draft, "publish", publish_with_conflict)
    batch_id = table.append_new(names(8))
    assert read_stored_values(table) == [*range(8), 30, 31] and not concurrent_batches
    assert sorted(row.name for row in table.added(batch_id, batch_id).collect()) == [
        2,
        3,
        6,
        7,
    ]


def test_draft_can_publish_to_next_path_after_rename_conflict(
    spark, tmp_path, monkeypatch
):
    original_move = folders.move_folder

    def move_with_conflict(*args):
        folders.write_file(spark, f"{tmp_path}/first/mark", b"theirs")
        original_move(*args)

    monkeypatch.setattr(folders, "move_folder", move_with_conflict)
    with folders.Draft(spark, str(tmp_path)) as draft:
        folders.write_file(spark, f"{draft.path}/mark", b"mine")
        assert not draft.publish(f"{tmp_path}/first") and draft.publish(
            f"{tmp_path}/second"
        )
    assert [marker.read_bytes() for marker in sorted(tmp_path.rglob("mark"))] == [
        b"theirs",
        b"mine",
    ]


def test_concurrent_appends_and_compactions_store_each_key_once(spark, table, names):
    for start in (0, 2):
        table.append_new(names(start, start + 2))
    writers = [
        partial(table.append_new, names(start, start + 20)) for start in (0, 10, 15)
    ]
    run_concurrently(spark, [*writers, table.compact, table.compact])
    assert read_stored_values(table) == list(range(35))


def test_compaction_merges_only_fragmented_partitions_and_keeps_reads_consistent(
    spark, table, names, tmp_path, monkeypatch
):
    live_query = table.live_query()
    for range_args in ((0, 4), (4, 8, 2), (8, 12, 2)):
        table.append_new(names(*range_args))
    expected_rows = collect_sorted_rows(table.read())
    files_before = table.files()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(folders.Draft, "publish", lambda *args: 1 / 0)
        table.compact()
    table.compact(target_bytes=100)
    assert table.files() == files_before

    table.compact()
    files_after = table.files()
    table.compact()
    assert table.files() == files_after and len(files_after) == len(files_before) - 2
    assert [file for file in files_before if "year=1" in file] == [
        f for f in files_after if "year=1" in f
    ]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.sql(live_query))
        == expected_rows
    )
    streamed_rows = []
    start_foreach_batch(
        table.follow(),
        lambda df, _: streamed_rows.extend(collect_sorted_rows(df)),
        f"{tmp_path}/progress",
    ).awaitTermination()
    assert streamed_rows == expected_rows

    for folder in table.replaced_folders():
        shutil.rmtree(folder)
    assert (
        table.append_new(names(4)) is None
        and collect_sorted_rows(spark.sql(live_query)) == expected_rows
    )


def test_compaction_preserves_totals_and_reduces_file_count(spark, sample_dir):
    totals = run_compact_store(spark, sample_dir).toArrow()
    file_count_columns = "files_before", "files_after"
    assert_matches_sql(
        totals.drop_columns(list(file_count_columns)), "history_totals", sample_dir
    )
    assert all(row["files_after"] < row["files_before"] for row in totals.to_pylist())
