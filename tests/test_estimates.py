"""Check that estimates stay within their error bounds of exact results computed in Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from policylake import codes
from policylake.events import CLAIM, EVENT_TYPES
from policylake.operators.bloom import build_filter, screen
from policylake.plans.estimates import seen_events, sketches
from tests.support.tables import read_rows


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_customer_and_policy_counts_within_error_bounds(spark, folder):
    events_by_period = defaultdict(list)
    for event_type in EVENT_TYPES:
        for event in read_rows(folder, event_type.table):
            for pattern in ("%Y-%m", "%Y", "all"):
                events_by_period[event["event_timestamp"].strftime(pattern)].append(
                    event
                )
    rows = sketches.run_approx_active_customers(spark, folder).collect()
    assert {row.period: row.events for row in rows} == {
        p: len(e) for p, e in events_by_period.items()
    }
    for period, _, *estimates in rows:
        for estimate, column in zip(estimates, ("customer_id", "policy_number")):
            exact_count = len({event[column] for event in events_by_period[period]})
            assert estimate == pytest.approx(exact_count, rel=0.03, abs=2)


def test_claim_quantiles_within_error_bounds(spark, folder):
    measures = {codes.CLAIM_SUBMITTED: "claim_amount"}
    measures |= dict.fromkeys(codes.CLAIM_DECISIONS, "days_to_process")
    groups = defaultdict(list)
    for event in read_rows(folder, CLAIM.table):
        if measure := measures.get(event["event_type"]):
            groups[event["claim_type"], measure].append(event[measure])
    rows = sketches.run_approx_claim_quantiles(spark, folder).collect()
    assert len(rows) == 4 * len(groups)
    for claim_type, measure, percentile, size, value in rows:
        values = sorted(groups[claim_type, measure])
        assert size == len(values) and value in values
        assert bisect_left(values, value) <= (percentile / 100 + 0.002) * size + 1
        assert bisect_right(values, value) >= (percentile / 100 - 0.002) * size - 1


def test_hot_key_counts_within_error_bounds(spark, folder):
    messages = read_rows(folder, "topic_messages")
    rows = sketches.run_approx_hot_keys(spark, folder).collect()
    for event_type in EVENT_TYPES:
        exact_counts = Counter(
            m["msg_key"] for m in messages if m["topic"] == event_type.topic
        )
        del exact_counts[None]
        total = exact_counts.total()
        reported = {row.msg_key: row for row in rows if row.topic == event_type.topic}
        assert {
            key for key, count in exact_counts.items() if count >= total / 100
        } <= reported.keys()
        for key, row in reported.items():
            assert row.topic_rows == total and exact_counts[key] >= total / 200
            assert abs(row.approx_rows - exact_counts[key]) <= total / 400


def test_seen_event_filter_has_no_false_negatives_and_few_false_positives(
    spark, folder
):
    rows = seen_events.run_approx_seen_event_filter(spark, folder).collect()
    for event_type in EVENT_TYPES:
        stored_ids = {
            event["event_id"] for event in read_rows(folder, event_type.table)
        }
        lookups = [
            (row.event_id, row.maybe_stored)
            for row in rows
            if row.topic == event_type.topic
        ]
        assert len(lookups) == len(read_rows(folder, f"{event_type.name}_outbox"))
        assert all(hit is True for event_id, hit in lookups if event_id in stored_ids)
        unseen_results = [
            hit for event_id, hit in set(lookups) if event_id not in stored_ids
        ]
        assert sum(unseen_results) <= 0.005 * len(unseen_results) + 2


def test_bloom_filter_size_and_false_positive_rate(spark, tmp_path):
    num_keys, path = 200_000, tmp_path / "filter"
    build_filter(spark.range(num_keys), ["id"]).write.parquet(str(path))
    assert sum(file.stat().st_size for file in path.glob("*.parquet")) < 3 * num_keys
    probed_df = screen(
        spark.range(2 * num_keys), ["id"], spark.read.parquet(str(path)), "passed"
    )
    assert num_keys <= probed_df.filter("passed").count() < num_keys * 1.003
