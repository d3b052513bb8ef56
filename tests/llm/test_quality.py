"""Test text counts against reference SQL and divergence rules against known low-quality text."""

import math
from itertools import product

import pytest
from pyspark.sql.functions import array_repeat, lit, size

from policylake.llm import quality
from policylake.llm.quality import js_distance, evaluate_quality, run_quality_verdicts
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    frame,
    generate_text,
    records,
    query_sql_records,
    words,
    write_corpus,
)
from tests.support.tables import read_rows

EIGHT_WORD_TEXT = "a b c d e f g h"
CASES = {
    101: (generate_text("shout", 200).upper(), "characters"),
    102: (
        " ".join(f"{word}$$$" for word in words(generate_text("noise", 200))),
        "characters",
    ),
    103: (" ".join(map(str, range(1_000, 1_200))), "characters"),
    104: (
        " ".join(w for w in words(generate_text("list", 900)) if len(w) > 5),
        "words",
    ),
    105: (generate_text("short", 19), "base"),
    106: (generate_text("just enough", 20), None),
    107: (
        f"{generate_text('twice', 15)} {generate_text('between', 70)} {generate_text('twice', 15)}",
        None,
    ),
    108: (
        f"{generate_text('twice', 15)} {generate_text('between', 69)} {generate_text('twice', 15)}",
        "base",
    ),
    109: ("x " * 8, "base"),
    110: ("x " * 9, "base"),
    111: (
        f"{EIGHT_WORD_TEXT}\n \n{EIGHT_WORD_TEXT}\n \n{EIGHT_WORD_TEXT}\r\n#*$%&|<>",
        "base",
    ),
}


def select_expected_columns(verdicts: list[dict], expected: list[dict]) -> list[dict]:
    return [{name: row[name] for name in expected[0]} for row in verdicts]


def test_sample_counts_match_sql_and_verdicts_agree_with_labels(spark, sample_dir):
    verdicts = records(run_quality_verdicts(spark, sample_dir), "doc_id")
    expected = query_sql_records("text_counts", sample_dir)
    assert select_expected_columns(verdicts, expected) == expected

    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    evaluated = [
        row for row in verdicts if row["doc_id"] in labels and not row["base_failed"]
    ]
    kept_by_label = [
        [row["kept"] for row in evaluated if labels[row["doc_id"]] == label]
        for label in (0, 1)
    ]
    assert (
        sum(kept_by_label[0]) / len(kept_by_label[0]) < 0.15
        and sum(kept_by_label[1]) / len(kept_by_label[1]) > 0.98
    )


def test_word_rule_rejects_low_quality_documents_and_keyword_lists(spark, sample_dir):
    sample = read_rows(sample_dir, "documents")
    # Synthetic keyword lists have a prose-like character distribution but no common words.
    keywords = [
        word for word in words(generate_text("keywords", 9_000)) if len(word) > 5
    ]
    lang_length_pairs = product({row["lang"] for row in sample}, (60, 300, 3_000))
    keyword_docs = [
        make_document(-1 - n, " ".join(keywords[:length]), lang=lang)
        for n, (lang, length) in enumerate(lang_length_pairs)
    ]
    verdicts_df = evaluate_quality(frame(spark, sample + keyword_docs))
    rejected_ids = {
        row.doc_id for row in verdicts_df.filter("reason = 'words'").collect()
    }
    assert rejected_ids >= {row["doc_id"] for row in keyword_docs}

    labels = read_rows(sample_dir, "labels")
    assert {row["quality"] for row in labels if row["doc_id"] in rejected_ids} == {0}


def test_handles_low_quality_text_thresholds_and_edge_cases(spark, tmp_path):
    clean_docs = [make_document(200 + n, generate_text(n, 150)) for n in range(20)]
    case_docs = [
        make_document(
            300, generate_text("alone", 200).upper(), lang="too rare for a reference"
        ),
        *(make_document(doc_id, text) for doc_id, (text, _) in CASES.items()),
    ]
    rows = EDGE_CASE_DOCUMENTS + clean_docs + case_docs
    verdicts = records(evaluate_quality(frame(spark, rows)), "doc_id")
    by_id = {row["doc_id"]: row for row in verdicts}
    assert len(verdicts) == len(rows) - 1

    unique_docs = {row["doc_id"]: row for row in rows if row["doc_id"] is not None}
    expected = query_sql_records(
        "text_counts", write_corpus(tmp_path, documents=[*unique_docs.values()])
    )
    assert select_expected_columns(by_id.values(), expected) == expected
    assert {doc_id: by_id[doc_id]["reason"] for doc_id in CASES} == {
        k: v[1] for k, v in CASES.items()
    }
    assert (
        all(by_id[row["doc_id"]]["kept"] for row in clean_docs) and by_id[2**62]["kept"]
    )
    assert by_id[300]["kept"] and by_id[300]["character_distance"] is None


def test_ngram_hash_collisions_are_resolved_by_comparing_words(spark, monkeypatch):
    def constant_hashes(words_col):
        return array_repeat(lit(7).cast("long"), size(words_col) - 7)

    monkeypatch.setattr(quality, "_window_hashes", constant_hashes)
    texts = [f"{EIGHT_WORD_TEXT} i j k", f"x {EIGHT_WORD_TEXT} y z {EIGHT_WORD_TEXT} y"]
    counts = (quality._count_repeated_ngram_words(lit(words(text))) for text in texts)
    assert spark.range(1).select(*counts).first() == (0, 18)


def test_js_distance_matches_known_values(spark):
    pairs = [([1, 3], [2, 6]), ([1, 0], [0, 5]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    actual = (
        spark.range(1).select(*(js_distance(lit(a), lit(b)) for a, b in pairs)).first()
    )
    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert list(actual) == [0, 1, pytest.approx(partial_overlap_distance), None]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(frame(spark, [])).isEmpty()
