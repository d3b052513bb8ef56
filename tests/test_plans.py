"""Tests for the physical plan properties that determine whether jobs scale to large tables."""

import io
import re
from contextlib import redirect_stdout

import pytest

from policylake.catalog import jobs
from policylake.events import POLICY
from policylake.operators.overlap import find_candidate_keys
from policylake.operators.validation import validate_messages, matches_topic
from policylake.sources.dataset import Dataset

pytestmark = pytest.mark.usefixtures("as_if_large")


def explain_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", explain_plan(df)))


def get_scan_details(df, heading: str) -> str:
    return " ".join(
        re.findall(rf"^{heading}: .*", explain_plan(df, "formatted"), re.MULTILINE)
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "claim_loss_ratios": 0,
        "policy_status_snapshot": 1,
        "monthly_claim_analysis": 1,
        "premium_collection_rate": 1,
        "claim_lifecycle": 1,
        "instalment_reconciliation": 1,
        "active_policies_as_of": 1,
        "approx_hot_keys": 1,
        "customer_360": 2,
        "arrears_aging": 2,
        "claim_development_triangle": 2,
    }.items(),
)
def test_job_uses_partial_aggregation_without_joins(spark, sample_dir, name, expected):
    result_df = jobs()[name](spark, sample_dir)
    assert count_shuffles(result_df) == expected
    assert (
        len(re.findall(r"Exchange .*\n.*Aggregate.*partial_", explain_plan(result_df)))
        == expected
    )
    assert not re.search("Join|Window|Python", explain_plan(result_df))


def test_validation_parses_once_in_jvm_without_shuffle(spark, sample_dir):
    messages_df = Dataset(spark, sample_dir).messages().filter(matches_topic(POLICY))
    valid_df = (
        validate_messages(messages_df, [POLICY])
        .filter("stage IS NULL")
        .select("policy.*")
    )
    plan = explain_plan(valid_df, "formatted")
    assert (
        plan.count("from_json(") == 1
        and "Python" not in plan
        and count_shuffles(valid_df) == 0
    )
    assert "EqualTo(topic,policy_events)" in get_scan_details(valid_df, "PushedFilters")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    report_df = jobs()["daily_new_policies"](spark, sample_dir)
    assert "EqualTo(event_type,POLICY_ISSUED)" in get_scan_details(
        report_df, "PushedFilters"
    )
    assert not re.search(
        "event_id|customer_id|product_name", get_scan_details(report_df, "ReadSchema")
    )


def test_time_range_prunes_year_partitions_and_pushes_down_month_filter(
    spark, sample_dir
):
    result_df = jobs()["dashboard_event_search"](spark, sample_dir)
    assert re.search(
        r"event_year#\d+ >= 2024", get_scan_details(result_df, "PartitionFilters")
    )
    assert "GreaterThanOrEqual(event_month,2024-05-01)" in get_scan_details(
        result_df, "PushedFilters"
    )


@pytest.mark.parametrize(("rows", "broadcasts"), [(10**5, 1), (10**7, 1), (10**9, 0)])
def test_batch_is_broadcast_only_within_size_limit(spark, sample_dir, rows, broadcasts):
    dataset = Dataset(spark, sample_dir)
    plan = explain_plan(
        find_candidate_keys(
            dataset.outbox(POLICY), rows, dataset.policies(), ["event_id"]
        )
    )
    assert plan.count("BroadcastHashJoin") == plan.count("Join") == broadcasts


@pytest.mark.parametrize(("limit", "broadcasts"), [(1000, 1), (3, 0)])
def test_products_are_broadcast_only_within_row_limit(
    spark, sample_dir, monkeypatch, limit, broadcasts
):
    monkeypatch.setattr("policylake.operators.skew.MAX_LOOKUP_ROWS", limit)
    plan = explain_plan(jobs()["daily_new_policies"](spark, sample_dir))
    assert plan.count("BroadcastHashJoin") == broadcasts


def test_leaderboard_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = explain_plan(jobs()["agent_leaderboard"](spark, sample_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)
