"""Report tests on small synthetic datasets, with hand-calculated results and boundary cases."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from policylake.catalog import jobs
from policylake.sources.dataset import Dataset
from policylake.streaming.clawbacks import compute_commission_clawbacks
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import (
    at,
    claim,
    message,
    policy,
    premium,
    make_product,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: collect_sorted_rows(
        jobs()[job](spark, write_tables(tmp_path, **tables))
    )


def test_premium_is_earned_when_policy_is_in_force_at_end_of_day(run):
    terms = {"annual_premium": 36_500}
    events = [
        policy("POLICY_ISSUED", "2024-01-30T23:00", **terms),
        policy("POLICY_LAPSED", "2024-02-04T01:00", **terms),
        policy(
            "POLICY_ISSUED", "2024-12-31", policy_number="P2", product_code="UNLISTED"
        ),
    ]
    assert_same_rows(
        run("earned_premium", raw_policy_events=events, dim_product=[make_product()]),
        [
            (date(2024, 1, 1), "LIFE", 2, Decimal("200.00")),
            (date(2024, 2, 1), "LIFE", 3, Decimal("300.00")),
            (date(2024, 12, 1), None, 1, Decimal("32.88")),
        ],
    )


def test_roll_rates_bucket_instalments_by_max_days_overdue(run):
    overdue_days = [(1, 0), (2, 29), (3, 0), (4, 1), (4, 30), (5, 60)]
    events = [
        premium(due_date=date(2024, month, 1), days_overdue=days)
        for month, days in overdue_days
    ]
    assert run(
        "arrears_roll_rates", raw_premium_events=[*events, premium(policy_number="P2")]
    ) == [
        ("late_1_29", "on_time", 1, 1.0),
        ("late_30_59", "late_60_plus", 1, 1.0),
        ("on_time", "late_1_29", 1, 0.5),
        ("on_time", "late_30_59", 1, 0.5),
    ]


def test_claim_payment_requires_active_approval_covering_amount(run):
    histories = {
        "sound": [("APPROVED", 2, 100), ("PAID", 2, 100)],
        "appealed": [("REJECTED", 1, 0), ("APPROVED", 2, 100), ("PAID", 3, 100)],
        "early": [("PAID", 1, 100), ("APPROVED", 2, 100)],
        "over": [("APPROVED", 1, 100), ("PAID", 2, 60), ("PAID", 3, 41)],
        "reversed": [("APPROVED", 1, 100), ("PAID", 2, 70), ("REJECTED", 3, 0)],
        "undecided": [("PAID", 4, 50)],
    }
    events = [
        claim(
            f"CLAIM_{status}",
            f"2024-03-0{day}",
            claim_id=claim_id,
            approved_amount=amount,
        )
        for claim_id, history in histories.items()
        for status, day, amount in history
    ]
    assert run("claim_payment_exceptions", raw_claim_events=events) == [
        ("early", "paid_before_approval", 100, 100, 0, at("2024-03-01")),
        ("over", "overpaid", 100, 101, 1, at("2024-03-02")),
        ("reversed", "rejected", 0, 70, 70, at("2024-03-02")),
        ("undecided", "never_decided", 0, 50, 50, at("2024-03-04")),
    ]


def test_top_customer_count_rounds_up_and_does_not_expand_for_ties(run):
    holdings = [
        ("A", 300),
        ("A", 200),
        *((customer_id, 100) for customer_id in "BCDEF"),
    ]
    events = [
        policy(
            policy_number=str(number), customer_id=customer_id, coverage_amount=coverage
        )
        for number, (customer_id, coverage) in enumerate(holdings)
    ]
    events.append(policy("POLICY_LAPSED", customer_id="G"))
    assert run(
        "cover_concentration", raw_policy_events=events, dim_product=[make_product()]
    ) == [
        ("LIFE", 1, 1, 500, 500, 0.5),
        ("LIFE", 20, 2, 100, 600, 0.6),
        ("LIFE", 5, 1, 500, 500, 0.5),
    ]


def test_month_is_restated_by_payments_ingested_after_fifth_of_next_month(run):
    on_time = at("2024-03-05T23:59:59.999")
    late = at("2024-03-06")
    events = [
        premium("PREMIUM_PAID", "2024-02-29", amount=400, ingested_at=on_time),
        premium("PREMIUM_PAID", "2024-02-01", amount=100, ingested_at=late),
        premium("PREMIUM_PAID", "2024-03-01", ingested_at=late),
        premium("PREMIUM_DUE", "2024-01-01", ingested_at=late),
    ]
    assert run("report_restatements", raw_premium_events=events) == [
        (date(2024, 2, 1), "collected_amount", 400, 500, 1, late, 0.25)
    ]


def test_dead_letter_is_not_resolved_by_event_stored_before_rejection(run):
    rejections = [
        (1, '{"event_id":"a"}'),
        (3, '{"event_id":"a"}'),
        (4, '{"event_id":"b"}'),
        (5, "{"),
    ]
    dead_letters = [
        {"letter_id": day, "raw": raw, "rejected_at": at(f"2024-03-0{day}")}
        | {"original_topic": "claim_events", "reason": "stage: detail: more"}
        for day, raw in rejections
    ]
    actual = run(
        "dead_letter_resolution",
        dead_letter_events=dead_letters,
        raw_claim_events=[claim(time="2024-03-02", event_id="a")],
        raw_policy_events=[policy(event_id="b")],
    )
    assert actual == [
        ("claim_events", "stage", "missing", 1, 1, at("2024-03-04")),
        ("claim_events", "stage", "stored_before", 1, 1, at("2024-03-03")),
        ("claim_events", "stage", "stored_since", 1, 1, at("2024-03-01")),
        ("claim_events", "stage", "unidentified", 1, 0, at("2024-03-05")),
    ]


def test_key_audit_flags_only_valid_messages_with_wrong_key_or_partition(run):
    def make_message(
        customer_id: str, key: bytes | None, partition: int = 0, **overrides
    ) -> dict:
        event = claim(customer_id=customer_id, **overrides)
        return message("claim_events", event, msg_key=key, msg_partition=partition)

    messages = [make_message("A", b"A"), make_message("A", None, 1, claim_amount=0)]
    messages += [
        make_message("B", b"B"),
        make_message("B", b"B", 1),
        make_message("C", None),
        make_message("C", b"c"),
    ]
    assert run("message_key_audit", topic_messages=messages) == [
        ("claim_events", "B", 2, 0, 0, 2),
        ("claim_events", "C", 2, 1, 1, 1),
    ]


def test_claims_exactly_thirty_days_and_five_percent_apart_are_duplicates(run):
    second_claims = {"P1": ("2024-03-31", 950), "P2": ("2024-03-31T00:00:00.001", 950)}
    second_claims["P3"] = "2024-03-02", 949
    events = [
        claim(
            time=time,
            claim_id=number + suffix,
            policy_number=number,
            claim_amount=amount,
        )
        for number, second_claim in second_claims.items()
        for suffix, (time, amount) in zip("ba", [("2024-03-01", 1_000), second_claim])
    ]
    actual = run("duplicate_claim_pairs", raw_claim_events=events)
    assert actual == [("P1a", "P1b", "P1", True, 50, 30 * 86_400)]


def test_risk_flag_predicts_only_strictly_later_lapse_within_ninety_days(run):
    lapse_times = {
        "P1": "2024-03-31",
        "P2": "2024-03-31T00:00:00.001",
        "P3": "2024-01-01",
    }
    lapses = [
        policy("POLICY_LAPSED", time, policy_number=number)
        for number, time in lapse_times.items()
    ]
    flags = [
        premium(time="2024-01-01", policy_number=n, days_overdue=30)
        for n in [*lapse_times, "P4"]
    ]
    assert_same_rows(
        run(
            "lapse_after_risk_flag", raw_policy_events=lapses, raw_premium_events=flags
        ),
        [(days, 4, 3, 1, 1 / 4, 1 / 3) for days in (5, 15, 30)]
        + [(45, 0, 3, 0, None, 0.0)],
    )


def test_cover_check_breaks_timestamp_ties_by_highest_event_id(run):
    policies = [
        policy("POLICY_LAPSED", "2024-03-01", event_id="y"),
        policy("POLICY_RENEWED", "2024-03-01", event_id="z", coverage_amount=320_000),
        policy("POLICY_CANCELLED", "2024-04-01", event_id="a"),
    ]
    claims = [
        claim(time="2024-02-29T23:59:59.999", event_id="1"),
        claim(time="2024-03-01", event_id="2"),
        claim(time="2024-03-02", event_id="3", claim_amount=320_001, customer_id="C2"),
        claim(time="2024-04-01", event_id="4"),
        claim(event_id="5", policy_number="P9"),
    ]
    actual = run(
        "claim_cover_check", raw_policy_events=policies, raw_claim_events=claims
    )
    assert [row[3:] for row in actual] == [
        (None, None, None, "not_yet_issued"),
        ("POLICY_RENEWED", 320_000, True, "covered"),
        ("POLICY_RENEWED", 320_000, False, "over_coverage"),
        ("POLICY_CANCELLED", 1_000_000, True, "ended"),
        (None, None, None, "unknown_policy"),
    ]


def test_chain_ladder_applies_historical_factors_to_recent_quarters(run):
    # The development factors are (150 + 450) / (100 + 200) = 2 and 180 / 150 = 1.2.
    payments = {
        "04": {"04": 100, "07": 50, "10": 30},
        "07": {"07": 200, "10": 250},
        "10": {"10": 10},
    }
    events = [
        claim(time=f"2024-{origin}-01", claim_id=origin) for origin in payments
    ] + [
        claim("CLAIM_PAID", f"2024-{month}-02", claim_id=origin, approved_amount=amount)
        for origin, paid_by_month in payments.items()
        for month, amount in paid_by_month.items()
    ]
    assert_same_rows(
        run("claim_reserve_estimate", raw_claim_events=events),
        [
            ("DEATH", date(2024, 4, 1), 180, 180.0, 0.0),
            ("DEATH", date(2024, 7, 1), 450, 540.0, 90.0),
            ("DEATH", date(2024, 10, 1), 10, 24.0, 14.0),
        ],
    )


def test_refund_is_unearned_premium_paid_for_last_term(run):
    history = [("POLICY_ISSUED", "2023-02-01"), ("POLICY_RENEWED", "2024-02-01T18:00")]
    policies = [
        policy(*event_args, policy_number=number)
        for number in "ABC"
        for event_args in history
    ]
    policies += [
        policy("POLICY_CANCELLED", "2024-02-11", policy_number=number)
        for number in "AB"
    ]
    due_dates = [date(2024, 1, 31), date(2024, 2, 1), date(2024, 3, 1), None]
    payments = [
        premium("PREMIUM_PAID", policy_number="A", due_date=day) for day in due_dates
    ]
    payments += [
        premium("PREMIUM_PAID", policy_number=number, amount=329) for number in "BC"
    ]
    # An annual premium of 12,000 earns 328.77 over ten days.
    assert run(
        "premium_refunds_due", raw_policy_events=policies, raw_premium_events=payments
    ) == [
        (
            "A",
            "C1",
            "POLICY_CANCELLED",
            date(2024, 2, 1),
            date(2024, 2, 11),
            2_000,
            329,
            1_671,
        )
    ]


def test_commission_is_clawed_back_if_policy_ends_in_first_year_without_reinstatement(
    spark, tmp_path
):
    lapse_times = {
        "early": "2023-12-31T23:59:59.999",
        "full": "2024-01-01",
        "back": "2023-02-01",
    }
    policies = [
        *(
            policy("POLICY_ISSUED", "2023-01-01", policy_number=number)
            for number in lapse_times
        ),
        *(
            policy("POLICY_LAPSED", time, policy_number=number)
            for number, time in lapse_times.items()
        ),
        policy("POLICY_REINSTATED", "2023-03-01", policy_number="back"),
    ]
    commissions_df = spark.sql(
        """SELECT *, 'COMMISSION_BOOKED' AS event_type FROM VALUES
           ('A', 'early', 1), ('A', 'early', 2), ('A', 'full', 4), ('B', 'back', 8), ('B', '?', 16)
           AS booked(agent_id, policy_number, commission_amount)"""
    )
    dataset = Dataset(spark, write_tables(tmp_path, raw_policy_events=policies))
    actual = collect_sorted_rows(
        compute_commission_clawbacks(commissions_df, dataset.policies())
    )
    assert actual == [("A", 3, 7, 1, 3, 4), ("B", 2, 24, 0, 0, 24)]


def test_arrears_aging_respects_bucket_boundaries_and_does_not_net_overpayments(run):
    due_dates = {
        age: date(2024, 12, 31) - timedelta(age) for age in (29, 30, 59, 60, 89, 90, -1)
    }
    events = [
        premium(due_date=day, amount=2**i) for i, day in enumerate(due_dates.values())
    ]
    events += [
        premium("PREMIUM_PAID", due_date=due_dates[89], amount=10, customer_id="C2"),
        premium("PREMIUM_PAID", "2025-01-01", due_date=due_dates[90]),
        premium(),
        premium("PREMIUM_PAID", amount=2_000),
    ]
    assert run("arrears_aging", raw_premium_events=events) == [
        ("C1", 6, due_dates[90], 1, 6, 14, 32)
    ]


def test_streak_requires_two_consecutive_late_instalments(run):
    overdue_days = [(1, 3), (2, 9), (3, 0), (4, 1), (5, 0), (6, 2), (6, 0), (12, 5)]
    events = [
        premium(due_date=date(2024, month, 1), days_overdue=days)
        for month, days in overdue_days
    ]
    assert run("late_payment_streaks", raw_premium_events=events) == [
        ("P1", date(2024, 1, 1), date(2024, 2, 1), 2, 9, False),
        ("P1", date(2024, 6, 1), date(2024, 12, 1), 2, 5, True),
    ]


def test_instalment_reconciliation_uses_first_bill_and_all_payments(run):
    events = [
        premium(policy_number="A", event_id="b", amount=900),
        premium(policy_number="A", event_id="a"),
        *(premium(policy_number=number) for number in "BCD"),
        *(premium("PREMIUM_PAID", policy_number=number) for number in "ACC"),
        premium(
            "PREMIUM_PAID",
            policy_number="B",
            amount=999,
            payment_date=date(2024, 1, 30),
        ),
        premium("PREMIUM_PAID", policy_number="E", payment_date=None),
        premium(policy_number="F", due_date=None),
    ]
    due_date = date(2024, 2, 1)
    assert run("instalment_reconciliation", raw_premium_events=events) == [
        ("A", due_date, 1_000, 1, 1_000, "settled", 1),
        ("B", due_date, 1_000, 1, 999, "underpaid", -2),
        ("C", due_date, 1_000, 2, 2_000, "overpaid", 1),
        ("D", due_date, 1_000, 0, 0, "unpaid", None),
        ("E", due_date, None, 1, 1_000, "unbilled", None),
    ]


def test_worklist_excludes_paid_terminated_unknown_and_below_threshold_policies(run):
    policies = [policy(policy_number=number) for number in "ABCD"]
    policies.append(
        policy("POLICY_RENEWED", "2024-05-01", policy_number="A", agent_id=None)
    )
    policies.append(policy("POLICY_LAPSED", "2024-05-01", policy_number="C"))
    events = [premium(policy_number=number, days_overdue=30) for number in "ABCE"] + [
        premium(policy_number="A", due_date=date(2024, 3, 1), days_overdue=45),
        premium("PREMIUM_PAID", policy_number="B", amount=1),
        premium(policy_number="D", days_overdue=29),
    ]
    actual = run(
        "lapse_risk_worklist", raw_policy_events=policies, raw_premium_events=events
    )
    assert actual == [("A", "C1", None, 12_000, 2, date(2024, 2, 1), 45)]


def test_change_of_terms_creates_version_even_with_zero_duration(run):
    events = [
        policy(time="2024-01-01"),
        policy(time="2024-02-01", agent_id="A2"),
        policy("POLICY_LAPSED", "2024-03-01", event_id="z"),
        policy(time="2024-03-01", event_id="y", annual_premium=1),
    ]
    actual = run("policy_status_history", raw_policy_events=events)
    assert [(*row[1:3], *row[6:]) for row in actual] == [
        (1, "POLICY_ISSUED", 12_000, at("2024-01-01"), at("2024-03-01"), 2),
        (2, "POLICY_ISSUED", 1, at("2024-03-01"), at("2024-03-01"), 1),
        (3, "POLICY_LAPSED", 12_000, at("2024-03-01"), None, 1),
    ]


def test_each_consecutive_event_pair_counts_as_transition(run):
    events = [policy(time=time) for time in ("2024-01-01", "2024-01-01", "2024-01-04")]
    events += [policy("POLICY_LAPSED", "2024-01-04T06:00"), policy(policy_number="P2")]
    assert_same_rows(
        run("policy_status_transitions", raw_policy_events=events),
        [
            ("POLICY_ISSUED", "POLICY_ISSUED", 2, 1, 2 / 3, 1.5),
            ("POLICY_ISSUED", "POLICY_LAPSED", 1, 1, 1 / 3, 0.25),
        ],
    )


def test_persistency_counts_policies_active_just_before_cutoff(run):
    events = [
        policy(time="2024-07-31", annual_premium=100),
        policy("POLICY_LAPSED", "2024-10-01"),
        policy(time="2024-07-01", policy_number="P2", annual_premium=300),
        policy("POLICY_LAPSED", "2024-09-30T23:59:59.999", policy_number="P2"),
        policy("POLICY_REINSTATED", "2024-12-31", policy_number="P2"),
    ]
    assert run("persistency_cohorts", raw_policy_events=events) == [
        (date(2024, 7, 1), 3, 2, 1, 0.5, 0.25),
        (date(2024, 7, 1), 6, 2, 1, 0.5, 0.75),
    ]


def test_survival_curve_right_censors_active_policies(run):
    events = [policy(time="2024-12-01", policy_number=number) for number in "ABC"] + [
        policy(time="2024-12-27", policy_number="D"),
        policy("POLICY_LAPSED", "2024-12-03", policy_number="A"),
        policy("POLICY_REINSTATED", "2024-12-04", policy_number="A"),
        policy("POLICY_CANCELLED", "2024-12-11", policy_number="B"),
        policy("POLICY_LAPSED", "2024-11-30", policy_number="C"),
    ]
    assert_same_rows(
        run("policy_survival_curve", raw_policy_events=events),
        [("AGENT", 2, 1, 4, 0.75), ("AGENT", 10, 1, 2, 0.375)],
    )


def test_late_arriving_events_restate_active_policies(run):
    late_arrival = {"ingested_at": at("2024-07-01")}
    events = [policy(policy_number=number) for number in "ACD"] + [
        policy("POLICY_LAPSED", "2024-06-30", policy_number="A", **late_arrival),
        policy(policy_number="B", **late_arrival),
        policy("POLICY_LAPSED", "2024-07-01", policy_number="C"),
        policy("POLICY_LAPSED", "2024-06-30", policy_number="D"),
    ]
    actual = run("active_policies_as_of", raw_policy_events=events)
    assert [(*row[:3], row[-1]) for row in actual] == [
        ("A", "POLICY_ISSUED", "POLICY_LAPSED", True),
        ("B", None, "POLICY_ISSUED", True),
        ("C", "POLICY_ISSUED", "POLICY_ISSUED", False),
    ]


def test_leaderboard_breaks_tenth_place_tie_by_lowest_agent_id(run):
    events = [
        policy(policy_number=agent_id, agent_id=agent_id) for agent_id in "ABCDEFGHIJK"
    ]
    events += [policy(policy_number="K2", agent_id="K"), policy(agent_id=None)]
    events.append(
        policy("POLICY_LAPSED", "2024-09-01", policy_number="K2", agent_id="A")
    )
    assert_same_rows(
        [row[1:] for row in run("agent_leaderboard", raw_policy_events=events)],
        [(1, "K", 2, 24_000, 1)]
        + [(*ranked_agent, 1, 12_000, 0) for ranked_agent in enumerate("ABCDEFGHI", 2)],
    )


def test_claim_lifecycle_uses_first_decision_and_calendar_days(run):
    events = [
        claim(time="2024-03-01T23:59"),
        claim("CLAIM_REJECTED", "2024-03-02", claim_amount=1),
        claim("CLAIM_APPROVED", "2024-03-05", approved_amount=70),
        *(
            claim("CLAIM_PAID", "2024-03-06", approved_amount=amount)
            for amount in (30, 40)
        ),
        claim("CLAIM_APPROVED", claim_id="K2", approved_amount=5),
    ]
    submitted_at = at("2024-03-01T23:59")
    decided_at = at("2024-03-02")
    assert [row[3:] for row in run("claim_lifecycle", raw_claim_events=events)] == [
        (320_000, "CLAIM_PAID", 5, submitted_at, "CLAIM_REJECTED", decided_at, 1, 70),
        (
            320_000,
            "CLAIM_APPROVED",
            1,
            None,
            "CLAIM_APPROVED",
            at("2024-03-01"),
            None,
            0,
        ),
    ]


def test_only_strictly_later_approval_overturns_rejection(run):
    reasons = {"A": " fraud_suspected ", "B": "\tFRAUD_SUSPECTED", "C": " ", "D": None}
    events = [
        claim(
            "CLAIM_REJECTED",
            claim_id=claim_id,
            rejection_reason=reason,
            claim_amount=10,
        )
        for claim_id, reason in reasons.items()
    ]
    events += [
        claim("CLAIM_APPROVED", "2024-03-02", claim_id=claim_id) for claim_id in "AAC"
    ]
    events.append(claim("CLAIM_APPROVED", claim_id="B"))
    assert run("rejection_reason_mix", raw_claim_events=events) == [
        ("DEATH", "FRAUD_SUSPECTED", 1, 10, 1, 0.25),
        ("DEATH", "MISSING", 2, 20, 1, 0.5),
        ("DEATH", "OTHER", 1, 10, 0, 0.25),
    ]


def test_outlier_is_strictly_above_q3_plus_three_iqr(run):
    # Q1 and Q3 are the third and seventh of nine values, so the threshold is 30 + 3 * 10.
    amounts = [1, 20, 20, 25, 25, 25, 30, 60, 61]
    events = [
        claim(claim_id=f"K{n}", claim_amount=amount) for n, amount in enumerate(amounts)
    ]
    assert run("claim_amount_outliers", raw_claim_events=events) == [
        ("K8", "DEATH", 61, 20, 30, 1)
    ]


def test_triangle_fills_empty_quarters_and_assigns_early_payments_to_lag_zero(run):
    payments = {"2024-03-31": 1, "2024-06-30": 2, "2024-12-31": 4, "2025-01-01": 8}
    events = [
        claim("CLAIM_PAID", time, approved_amount=amount)
        for time, amount in payments.items()
    ]
    events += [claim(time="2024-04-01"), claim(time="2024-06-30", claim_id="K2")]
    assert run("claim_development_triangle", raw_claim_events=events) == [
        ("DEATH", date(2024, 4, 1), 0, 2, 3, 3),
        ("DEATH", date(2024, 4, 1), 1, 2, 0, 3),
        ("DEATH", date(2024, 4, 1), 2, 2, 4, 7),
    ]


def test_loss_ratio_groups_payments_by_event_year_and_latest_product(run):
    actual = run(
        "product_loss_ratio",
        raw_policy_events=[
            policy(),
            policy("POLICY_LAPSED", "2024-12-01", product_code="NEW"),
        ],
        raw_premium_events=[premium(), premium("PREMIUM_PAID", "2024-01-01")],
        raw_claim_events=[
            claim("CLAIM_PAID", approved_amount=250),
            claim(
                "CLAIM_PAID", "2023-12-31T23:59", policy_number="P9", approved_amount=7
            ),
        ],
    )
    assert actual == [(2023, None, 0, 7, None), (2024, "NEW", 1_000, 250, 0.25)]


def test_timeline_breaks_timestamp_ties_by_source(run):
    time = "2024-03-01"
    actual = run(
        "customer_timeline",
        raw_policy_events=[policy(time=time, event_id="b")],
        raw_claim_events=[claim("CLAIM_PAID", time, event_id="c", approved_amount=300)],
        raw_premium_events=[
            premium("PREMIUM_PAID", time, event_id="a"),
            premium(event_id="d"),
        ],
    )
    assert [(row[1], *row[5:]) for row in actual] == [
        ("c", 2, -300, -300, at("2024-02-01")),
        ("b", 3, 0, -300, at(time)),
        ("a", 4, 1_000, 700, at(time)),
        ("d", 1, 0, 0, None),
    ]


def test_policy_transfer_changes_tiers_of_both_customers(run):
    events = [
        policy(time="2023-12-31", annual_premium=50_000),
        policy(
            "POLICY_RENEWED", "2024-01-01", customer_id="C2", annual_premium=150_001
        ),
        policy(
            time="2023-01-01",
            policy_number="P2",
            customer_id="C2",
            annual_premium=49_999,
        ),
        policy(time="2025-01-01", policy_number="P3", customer_id="C3"),
    ]
    assert run("tier_migration", raw_policy_events=events) == [
        ("SILVER", "NONE", 1, -50_000),
        ("STANDARD", "GOLD", 1, 150_001),
    ]


def test_cross_holdings_deduplicates_products_per_customer(run):
    events = [
        policy(policy_number=str(number), customer_id=customer_id, product_code=code)
        for number, (customer_id, code) in enumerate(["1a", "1a", "1B", "2a", "3c"])
    ]
    events.append(policy("POLICY_LAPSED", customer_id="2", product_code="B"))
    assert run("product_cross_holdings", raw_policy_events=events) == [
        ("B", "a", 1, 2, 1, 1.5)
    ]


def test_offset_gaps_are_detected_per_partition(run):
    message_specs = [(0, 5, 1), (0, 6, 3), (0, 6, 3), (0, 2**33, 2), (1, 7, 1)]
    messages = [
        message(
            "any",
            None,
            msg_partition=partition,
            msg_offset=offset,
            sent_at=at(f"2025-03-0{day}"),
        )
        for partition, offset, day in message_specs
    ]
    assert run("offset_gaps", topic_messages=messages) == [
        ("any", 0, 7, 2**33 - 1, 2**33 - 7, at("2025-03-03"), at("2025-03-02"))
    ]


def test_top_key_tie_resolves_to_lowest_key_in_unsigned_byte_order(run):
    duplicate = message("any", b"abc", msg_key=b"\xff")
    messages = [
        duplicate,
        message("any", None, msg_key=b"a"),
        message("any", b"d", msg_key=None),
    ]
    messages += [duplicate, message("any", b"", msg_key=None, msg_partition=1)]
    assert run("partition_load", topic_messages=messages) == [
        ("any", 0, 3, 4, 2, b"a", 1, 1.5),
        ("any", 1, 1, 0, 0, None, 0, 0.5),
    ]


def test_reference_differing_in_case_or_whitespace_is_orphaned(run):
    actual = run(
        "orphan_references",
        dim_product=[make_product(is_active=False)],
        raw_policy_events=[policy(), policy(product_code="term")],
        raw_claim_events=[claim(), claim(policy_number="P1 ")],
        raw_premium_events=[
            premium(time=f"2024-0{n}-01", policy_number="p1") for n in (2, 4)
        ],
    )
    assert actual == [
        ("claim", "P1 ", 1, 1, at("2024-03-01"), at("2024-03-01")),
        ("policy", "term", 1, 1, at("2024-01-15"), at("2024-01-15")),
        ("premium", "p1", 2, 1, at("2024-02-01"), at("2024-04-01")),
    ]


def test_ingestion_delays_are_floored_and_percentiles_are_discrete(run):
    ingested_at = at("2024-03-01")
    event_times = (
        ingested_at - timedelta(microseconds=delay) for delay in (-1, 0, 2_999, 7_000)
    )
    events = [
        claim(event_timestamp=time, ingested_at=ingested_at) for time in event_times
    ]
    assert run("ingestion_delay_profile", raw_claim_events=events) == [
        ("claim", date(2024, 3, 1), 4, 1, 2, 0, 7, 7, 7)
    ]
