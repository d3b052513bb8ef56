"""Check mix targets against a Python reference and sampling against inclusion probabilities."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from policylake.llm.mixing import MixConfig, build_mix_plan, apply_mix, run_source_mix
from tests.llm.support import (
    DOCUMENTS_WITH_IDS,
    EDGE_CASE_DOCUMENTS,
    make_document,
    frame,
    records,
    words,
)
from tests.support.tables import read_rows


def reference_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(sources, cycle((3, 1, 2))))
    targets = {}
    while True:
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        if not (
            capped := [
                name for name in weights if scale * weights[name] > 2 * sizes[name]
            ]
        ):
            return targets | {name: scale * weight for name, weight in weights.items()}
        for name in capped:
            targets[name] = 2 * sizes[name]
            del weights[name]


def assert_meets_targets(plan: list[dict], rows: list[dict]) -> None:
    source_sizes = Counter()
    doc_sizes = Counter()
    by_source = defaultdict(list)
    for row in rows:
        source_sizes[row["source"]] += len(words(row["text"]))
        doc_sizes[row["doc_id"]] += len(words(row["text"]))
    assert [(row["doc_id"], row["size"]) for row in plan] == sorted(doc_sizes.items())
    for row in plan:
        by_source[row["source"]].append(row)
        assert row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 2
    for source, target in reference_targets(source_sizes).items():
        source_rows = by_source[source]
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert all(row["source_size"] == source_sizes[source] for row in source_rows)
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(r["size"] for r in source_rows) / 2
        )
        expected_size = sum(row["inclusion"] * row["size"] for row in source_rows)
        assert expected_size == pytest.approx(
            target % max(source_sizes[source], 1), abs=1e-6
        )


def test_sample_meets_source_targets_within_tolerance(spark, sample_dir):
    plan = records(run_source_mix(spark, sample_dir), "doc_id")
    assert_meets_targets(plan, read_rows(sample_dir, "documents"))


def test_plan_with_edge_cases_and_skew_is_independent_of_order_and_partitioning(
    spark, request
):
    sources = ["big"] * 6 + ["", "Z", "é", "😀", "\uffff", None]
    rows = [
        make_document(100 + n, "w " * (n * 37 % 900), source=sources[n % 12])
        for n in range(120)
    ]
    rows.append(make_document(99, None, source="wordless"))
    plan = records(build_mix_plan(frame(spark, EDGE_CASE_DOCUMENTS + rows)), "doc_id")
    assert_meets_targets(plan, DOCUMENTS_WITH_IDS + rows)

    request.getfixturevalue("as_if_large")
    rerun_plan = records(
        build_mix_plan(frame(spark, (EDGE_CASE_DOCUMENTS + rows)[::-1])), "doc_id"
    )
    assert [row["copies"] for row in rerun_plan] == [row["copies"] for row in plan]


def test_sampling_rates_match_unequal_inclusion_probabilities(spark):
    rows = [make_document(n, "w " * (1, 4, 16, 400)[n % 4]) for n in range(4_000)]
    plan_by_size = (
        build_mix_plan(frame(spark, rows), MixConfig(total_share=0.98))
        .toPandas()
        .groupby("size")
    )
    probabilities = plan_by_size["inclusion"].mean()
    assert probabilities[400] == 1 and probabilities[16] == pytest.approx(
        2 * probabilities[4]
    )
    assert list(plan_by_size["copies"].mean()) == pytest.approx(
        list(probabilities), abs=0.04
    )


def test_mix_upsamples_and_drops_complete_rows(spark):
    docs = frame(
        spark, [make_document(n, "two words", source=s) for n, s in enumerate("aabb")]
    )
    mixed_df = apply_mix(docs, MixConfig(weights={"a": 1}, total_share=1))
    assert mixed_df.dtypes == docs.dtypes
    assert [(row["doc_id"], row["copies"]) for row in records(mixed_df, "doc_id")] == [
        (doc_id, "mine") for doc_id in (0, 0, 1, 1)
    ]


def test_empty_input_returns_no_rows(spark):
    assert build_mix_plan(frame(spark, [])).isEmpty()
