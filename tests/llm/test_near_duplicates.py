"""Check the Jaccard similarity join against a brute-force Python reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from policylake.llm import near_duplicates
from policylake.llm.minhash import MinHashConfig, compute_sketches
from tests.llm.support import (
    DOCUMENTS_WITH_IDS,
    EDGE_CASE_DOCUMENTS,
    make_document,
    frame,
    generate_text,
    records,
    words,
)
from tests.support.tables import LARGE_DATASET_CONFIG, read_rows


def shingles(text: str | None) -> set[tuple]:
    tokens = words(text)
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


def reference_similar_pairs(rows: list[dict]) -> dict[tuple[int, int], float]:
    shingle_sets = {row["doc_id"]: shingles(row["text"]) for row in rows}
    pairs = {}
    for (a, left), (b, right) in combinations(sorted(shingle_sets.items()), 2):
        if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            intersection_size = len(left & right)
            if 5 * intersection_size >= 4 * (
                union_size := len(left) + len(right) - intersection_size
            ):
                pairs[a, b] = intersection_size / union_size
    return pairs


def reference_clusters(rows: list[dict]) -> list[tuple[int, int, int]]:
    edges, clusters = reference_similar_pairs(rows), {
        row["doc_id"]: {row["doc_id"]} for row in rows
    }
    for a, b in edges:
        merged = clusters[a] | clusters[b]
        clusters |= dict.fromkeys(merged, merged)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (doc_id, min(cluster), degrees[doc_id]) for doc_id, cluster in clusters.items()
    )


def crowd() -> list[dict]:
    """Generate edits of one text, a chain of overlapping texts, and pairs around Jaccard 0.8."""
    rng = random.Random(1)
    base = words(generate_text("base", 200))
    chain_words = words(generate_text("chain", 400))
    edits = [
        [w if rng.random() > 0.012 else f"edit{n}" for w in base] for n in range(60)
    ]
    chain = [chain_words[start : start + 104] for start in range(0, 120, 10)]
    at_threshold = words(generate_text("exact", 104))
    below_threshold = words(generate_text("under", 104))
    texts = [
        *edits,
        *[base] * 25,
        *chain,
        at_threshold,
        at_threshold[:84],
        below_threshold,
        below_threshold[:83],
    ]
    return [
        make_document(100 + index, " ".join(text)) for index, text in enumerate(texts)
    ]


def test_sample_clusters_and_degrees_match_brute_force(spark, sample_dir):
    actual = near_duplicates.run_near_duplicates(spark, sample_dir).collect()
    assert sorted(row[:3] for row in actual) == reference_clusters(
        read_rows(sample_dir, "documents")
    )


def test_handles_edge_cases_and_clusters_spanning_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BUCKET_BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(near_duplicates, "_TEXT_BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_IDS", 0)
    session = spark.newSession()
    for setting in (
        LARGE_DATASET_CONFIG | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ).items():
        session.conf.set(*setting)
    actual = near_duplicates.find_near_duplicates(
        frame(session, EDGE_CASE_DOCUMENTS + crowd())
    ).collect()
    assert sorted(row[:3] for row in actual) == reference_clusters(
        DOCUMENTS_WITH_IDS + crowd()
    )
    assert [row.doc_id for row in actual if row.n_rows > 1] == [5]


@pytest.fixture
def dealt_rows(monkeypatch) -> list[int]:
    """Shrink the block sizes and record how many signatures, then texts, are sent to tiles."""
    counts = []
    original_in_tiles = near_duplicates.in_tiles

    def spy_in_tiles(members, compare, schema):
        counts.append(members.selectExpr("explode(facing)").count())
        return original_in_tiles(members, compare, schema)

    monkeypatch.setattr(near_duplicates, "in_tiles", spy_in_tiles)
    monkeypatch.setattr(near_duplicates, "_BUCKET_BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(near_duplicates, "_TEXT_BLOCK_DOCUMENTS", 4)
    return counts


def test_clusters_templated_pages_without_all_pairs_comparison(spark, dealt_rows):
    template = words(generate_text("template", 150))
    texts = [
        [*template[: n % 150], f"visit{n}", *template[n % 150 + 1 :]]
        for n in range(500)
    ]
    texts += [texts[0], template[:125], template[:118]]
    rows = [make_document(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    actual = near_duplicates.find_near_duplicates(frame(spark, rows)).collect()
    assert sorted(row[:3] for row in actual) == reference_clusters(rows)
    # Comparing all pairs would replicate each signature to about 1,000 tiles and each text to 125.
    signature_count, text_count = dealt_rows
    assert signature_count < 50 * len(rows) and text_count < 10 * len(rows)


def test_long_chain_replicates_texts_only_to_candidate_tiles(spark, dealt_rows):
    chain_words = words(generate_text("chain", 5_100))
    rows = [
        make_document(start, " ".join(chain_words[start : start + 104]))
        for start in range(0, 5_000, 10)
    ]
    actual = near_duplicates.find_similar_pairs(frame(spark, rows)).collect()
    assert sorted(actual) == sorted(
        (*pair, jaccard) for pair, jaccard in reference_similar_pairs(rows).items()
    )
    assert len(actual) == len(rows) - 1 and dealt_rows[1] < 10 * len(rows)


def test_duplicate_id_resolves_to_one_text_regardless_of_row_order(spark):
    first = generate_text("first", 100)
    second = generate_text("second", 100)
    rows = [make_document(1, first), make_document(1, second)]
    rows += [make_document(2, f"{first} more"), make_document(3, f"{second} more")]
    forward_pairs, reverse_pairs = (
        near_duplicates.find_similar_pairs(frame(spark, ordered_rows)).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_pairs == reverse_pairs and [row.doc_id for row in forward_pairs] == [
        1
    ]


def test_finds_all_similar_pairs_between_distinct_texts(spark):
    rows, first_id_by_shingles = crowd(), {}
    canonical_ids = {
        row["doc_id"]: first_id_by_shingles.setdefault(
            frozenset(shingles(row["text"])), row["doc_id"]
        )
        for row in rows
    }
    expected = {
        (a, b): jaccard
        for (a, b), jaccard in reference_similar_pairs(rows).items()
        if canonical_ids[a] == a and canonical_ids[b] in (a, b)
    }
    actual = near_duplicates.find_similar_pairs(frame(spark, rows)).collect()
    assert sorted(actual) == sorted(
        (*pair, jaccard) for pair, jaccard in expected.items()
    )
    assert 0.8 in expected.values()


def test_keeps_one_complete_row_per_cluster(spark):
    docs = frame(spark, EDGE_CASE_DOCUMENTS)
    deduped_df = near_duplicates.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert [row["doc_id"] for row in records(deduped_df, "doc_id")] == [
        -5,
        2,
        3,
        5,
        7,
        2**62,
    ]


def test_posterior_matches_beta_distribution():
    actual = MinHashConfig().posterior(np.array([0, 4]), 4)
    assert actual == pytest.approx([0.2**5, 1 - 0.8**5], rel=0.001)


@pytest.mark.parametrize(
    ("kept_words", "jaccard", "survivors"), [(84, 0.8, 500), (44, 0.4, 0)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    kept_words, jaccard, survivors
):
    config = MinHashConfig()
    full_texts = [generate_text(seed, 104) for seed in range(500)]
    texts = pa.array(
        full_texts + [" ".join(words(text)[:kept_words]) for text in full_texts]
    )
    signatures = config.signature_rows(compute_sketches(texts, config)["signature"])
    match_rates = (signatures[:500] == signatures[500:]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(jaccard, abs=0.01)
    assert match_rates.var() == pytest.approx(
        jaccard * (1 - jaccard) / config.hashes, rel=0.2
    )
    left, _ = config.hopeful_pairs(signatures, np.arange(500), np.arange(500, 1_000))
    assert len(left) == survivors


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.find_near_duplicates(frame(spark, [])).isEmpty()
