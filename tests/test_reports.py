"""Tests for the five dashboard reports, using synthetic data and hand-calculated results."""

from decimal import Decimal

import pytest

from policylake.plans.dashboards.views import execute_sql
from policylake.sources.dataset import Dataset
from tests.support.compare import collect_sorted_rows
from tests.support.tables import at, claim, policy, premium, make_product, write_tables


def make_sale_fields(policy_number, customer_id, product_code, annual_premium) -> dict:
    return {
        "policy_number": policy_number,
        "customer_id": customer_id,
        "product_code": product_code,
        "annual_premium": annual_premium,
    }


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    policies = [
        policy(
            "POLICY_ISSUED",
            "2024-01-31T10:00",
            **make_sale_fields("A", "C1", "TERM", 300_000),
        ),
        policy(
            "POLICY_ISSUED",
            "2024-01-31T23:59:59.999",
            **make_sale_fields("B", "C1", "TERM", 200_001),
        ),
        policy(
            "POLICY_RENEWED",
            "2024-03-01",
            **make_sale_fields("A", "C1", "TERM", 299_999),
        ),
        policy(
            "POLICY_ISSUED",
            "2024-02-01",
            **make_sale_fields("C", "C2", "UNLISTED", 200_000),
        ),
        policy(
            "POLICY_LAPSED", "2024-02-20", **make_sale_fields("D", "C3", "CARE", 9_000)
        ),
        policy(
            "POLICY_ISSUED",
            "2024-02-01T08:00",
            **make_sale_fields("D", "C3", "CARE", 9_000),
        ),
        policy(
            "POLICY_CANCELLED",
            "2024-02-10",
            **make_sale_fields("E", "C4", "CARE", 50_000),
        ),
        policy(
            "POLICY_REINSTATED",
            "2024-02-10",
            **make_sale_fields("E", "C4", "CARE", 50_000),
        ),
        policy(
            "POLICY_RENEWED",
            "2024-02-01",
            **make_sale_fields("F", "C5", "TERM", 49_999),
        ),
    ]
    claims = [
        claim("CLAIM_SUBMITTED", "2024-02-02", days_to_process=1),
        claim(
            "CLAIM_APPROVED", "2024-02-05", approved_amount=10_000, days_to_process=4
        ),
        claim("CLAIM_PAID", "2024-02-06", approved_amount=10_000, days_to_process=5),
        claim("CLAIM_REJECTED", "2024-02-07", customer_id="C3", days_to_process=3),
        claim("CLAIM_SUBMITTED", "2024-03-02", customer_id="C9", days_to_process=7),
    ]
    premiums = [
        premium("PREMIUM_DUE", "2024-01-05"),
        premium("PREMIUM_PAID", "2024-01-06", amount=5_000),
        premium(
            "PREMIUM_PAID",
            "2024-01-07",
            customer_id="C2",
            amount=7_000,
            days_overdue=30,
        ),
        premium("PREMIUM_OVERDUE", "2024-02-05", customer_id="C2", days_overdue=45),
        premium("LAPSE_WARNING", "2024-02-06", customer_id="C4", days_overdue=29),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("book"),
        raw_policy_events=policies,
        raw_claim_events=claims,
        raw_premium_events=premiums,
        dim_product=[
            make_product("TERM"),
            make_product("CARE", "HEALTH", is_active=False),
        ],
    )
    return lambda query: collect_sorted_rows(
        execute_sql(Dataset(spark, data_dir), query)
    )


def test_daily_new_policies_excludes_unknown_products_and_rounds_half_up(ask):
    assert ask("SELECT * FROM v_daily_new_policies") == [
        (at("2024-01-31"), "TERM", "LIFE", "AGENT", 2, 2_000_000, 500_001, 250_001),
        (at("2024-02-01"), "CARE", "HEALTH", "AGENT", 1, 1_000_000, 9_000, 9_000),
    ]


def test_current_status_uses_latest_event_with_event_id_tiebreaker(ask):
    assert dict(
        ask("SELECT policy_number, current_status FROM v_policy_status_snapshot")
    ) == {
        "A": "POLICY_RENEWED",
        "B": "POLICY_ISSUED",
        "C": "POLICY_ISSUED",
        "D": "POLICY_LAPSED",
        "E": "POLICY_REINSTATED",
        "F": "POLICY_RENEWED",
    }


def test_claim_analysis_aggregates_both_approval_and_payment_events(ask):
    assert ask("SELECT * FROM v_monthly_claim_analysis") == [
        (
            at("2024-02-01"),
            "DEATH",
            4,
            1,
            1,
            25,
            20_000,
            Decimal("3.3"),
            Decimal("0.0312"),
        ),
        (at("2024-03-01"), "DEATH", 1, 0, 0, 0, 0, 7, None),
    ]


def test_collection_rate_can_exceed_100_and_is_null_without_premiums_due(ask):
    assert ask("SELECT * FROM v_premium_collection_rate") == [
        (at("2024-01-01"), 1, 2, 200, 0, 1, 12_000),
        (at("2024-02-01"), 0, 0, None, 1, 1, None),
    ]


def test_assigns_tiers_only_to_customers_with_active_policies(ask):
    columns = "customer_id, total_annual_premium, claim_count, lapse_risk_count, customer_tier"
    assert ask(f"SELECT {columns} FROM v_customer_360") == [
        ("C1", 500_000, 1, 0, "PLATINUM"),
        ("C2", 200_000, 0, 2, "GOLD"),
        ("C4", 50_000, 0, 0, "SILVER"),
        ("C5", 49_999, 0, 0, "STANDARD"),
    ]


def test_raw_tables_expose_derived_columns_in_sql(ask):
    query = """SELECT (SELECT max(loss_ratio) FROM raw_claim_events) AS ratio,
                          (SELECT count_if(is_lapse_risk) FROM raw_premium_events) AS at_risk,
                          count(*) AS listed
                   FROM raw_policy_events JOIN dim_product USING (product_code)"""
    assert ask(query) == [(Decimal("0.0312"), 2, 8)]
