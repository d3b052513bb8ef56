"""Tests for exact deduplication based on content-defined chunk fingerprints."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from policylake.llm import exact_dedup
from tests.llm.support import (
    DOCUMENTS_WITH_IDS,
    EDGE_CASE_DOCUMENTS,
    make_document,
    frame,
    generate_text,
    records,
    query_sql_records,
)


def test_sample_matches_reference_sql(spark, sample_dir):
    actual = records(exact_dedup.run_exact_duplicates(spark, sample_dir), "doc_id")
    assert actual == query_sql_records("exact_duplicates", sample_dir)


def test_chunks_are_lossless_bounded_and_stable_under_edits(spark):
    text = generate_text(1, 20_000)
    texts = [text, f"A new start. {text}", "same.\n" * 9_000, "😀" * 70_000, "...", ""]
    chunked_df = frame(spark, [make_document(*row) for row in enumerate(texts)]).select(
        "doc_id", exact_dedup.split_content_defined_chunks(col("text")).alias("chunks")
    )
    chunks = [row["chunks"] for row in records(chunked_df, "doc_id")]
    assert ["".join(doc_chunks) for doc_chunks in chunks] == texts
    assert max(len(chunk) for doc_chunks in chunks for chunk in doc_chunks) < 25_000
    assert len(chunks[0]) > 30 and len(set(chunks[1]) - set(chunks[0])) <= 2


@pytest.mark.parametrize(
    "bits", [64, 1], ids=["wide fingerprints", "clashing fingerprints"]
)
def test_handles_edge_cases_reordered_chunks_and_skew(spark, as_if_large, bits):
    first = generate_text("a", 900)
    second = generate_text("b", 900)
    texts = [
        first + second,
        second + first,
        first + second + " ",
        "a",
        "A",
        *["dominant"] * 20,
    ]
    rows = [make_document(100 + index, text) for index, text in enumerate(texts)]
    result_df = exact_dedup.exact_duplicates(
        frame(spark, EDGE_CASE_DOCUMENTS + rows), bits
    )

    expected = {}
    for row in DOCUMENTS_WITH_IDS + rows:
        text = row["text"] or ""
        group = [
            other["doc_id"]
            for other in DOCUMENTS_WITH_IDS + rows
            if (other["text"] or "") == text
        ]
        expected[row["doc_id"]] = {
            "doc_id": row["doc_id"],
            "keep_id": max(group),
            "group_size": len(group),
            "kept": row["doc_id"] == max(group),
            "text_sha256": sha256(text.encode()).hexdigest(),
            "n_rows": group.count(row["doc_id"]),
        }
    assert records(result_df, "doc_id") == [expected[key] for key in sorted(expected)]


def test_keeps_one_complete_row_per_text(spark):
    docs = frame(spark, EDGE_CASE_DOCUMENTS)
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert [(row["doc_id"], row["kept"]) for row in records(deduped_df, "doc_id")] == [
        (doc_id, "mine") for doc_id in (0, 1, 2, 4, 5, 7, 2**62)
    ]


def test_texts_sharing_an_id_are_deduplicated_independently(spark):
    rows = [(1, "copied"), (1, "own"), (1, "own"), (2, "copied"), (3, None), (3, "")]
    deduped_df = exact_dedup.drop_exact_duplicates(
        frame(spark, [make_document(*row) for row in rows])
    )
    actual = [
        (row["doc_id"], row["text"] or "") for row in records(deduped_df, "doc_id")
    ]
    assert actual == [(1, "own"), (2, "copied"), (3, "")]


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.exact_duplicates(frame(spark, [])).isEmpty()
