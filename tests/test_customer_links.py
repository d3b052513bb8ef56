"""Check connected components and distances in the shared-policy graph against a Python BFS."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from policylake.events import CLAIM, EVENT_TYPES
from policylake.plans.customers.links import (
    run_fraud_link_distance,
    run_linked_customer_groups,
)
from tests.support.compare import collect_sorted_rows
from tests.support.tables import claim, policy, premium, read_rows, write_tables

FRAUD_REJECTION = {
    "event_type": "CLAIM_REJECTED",
    "rejection_reason": "FRAUD_SUSPECTED",
}


class CustomerGraph:
    def __init__(self, folder: str) -> None:
        self.policies = defaultdict(set)
        self.customers = defaultdict(set)
        for event_type in EVENT_TYPES:
            for event in read_rows(folder, event_type.table):
                self.policies[event["customer_id"]].add(event["policy_number"])
                self.customers[event["policy_number"]].add(event["customer_id"])

    def hops_from(self, start: str) -> dict[str, int]:
        hops, queue = {start: 0}, [start]
        for customer in queue:
            for policy_number in self.policies[customer]:
                for neighbour in self.customers[policy_number] - hops.keys():
                    hops[neighbour] = hops[customer] + 1
                    queue.append(neighbour)
        return hops


@pytest.fixture
def chain_dir(tmp_path) -> str:
    """Write a shuffled 13-customer chain with a suspect at each end, plus an isolated customer."""
    customer_ids = random.Random(2).sample([f"C{i}" for i in range(13)], 13)
    return write_tables(
        tmp_path,
        raw_policy_events=[
            policy(policy_number=c, customer_id=c) for c in [*customer_ids, "loner"]
        ],
        raw_premium_events=[
            premium(policy_number=owner, customer_id=payer)
            for owner, payer in pairwise(customer_ids)
        ],
        raw_claim_events=[
            claim(**FRAUD_REJECTION, policy_number=c, customer_id=c)
            for c in customer_ids[::12]
        ],
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "chain_dir"])
def folder(request, monkeypatch) -> str:
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr("policylake.operators.graph._MANY_LINKS", 0)
        monkeypatch.setattr("policylake.operators.graph._SHALLOW_HOPS", 0)
        monkeypatch.setattr("policylake.operators.graph._TASK_LINKS", 6)
    return request.getfixturevalue(request.param)


def test_customer_groups_match_bfs(spark, folder):
    graph, expected = CustomerGraph(folder), []
    for customer in graph.policies:
        group = graph.hops_from(customer)
        policy_numbers = set().union(*(graph.policies[member] for member in group))
        expected.append((customer, min(group), len(group), len(policy_numbers)))
    assert sorted(
        collect_sorted_rows(run_linked_customer_groups(spark, folder))
    ) == sorted(expected)


def test_long_chain_forms_one_connected_component(spark, tmp_path):
    customer_ids = [f"C{i:04}" for i in range(1000)]
    events = [
        premium(policy_number=a, customer_id=c)
        for a, b in pairwise(customer_ids)
        for c in (a, b)
    ]
    groups_df = run_linked_customer_groups(
        spark, write_tables(tmp_path, raw_premium_events=events)
    )
    assert collect_sorted_rows(groups_df) == [
        (c, "C0000", 1000, 999) for c in customer_ids
    ]


def test_long_chain_has_exact_distances_and_nearest_suspects(spark, tmp_path):
    customer_ids = [f"C{i:04}" for i in range(1001)]
    events = [
        premium(policy_number=a, customer_id=c)
        for a, b in pairwise(customer_ids)
        for c in (a, b)
    ]
    claims = [
        claim(**FRAUD_REJECTION, policy_number=c, customer_id=c)
        for c in customer_ids[::1000]
    ]
    data_dir = write_tables(
        tmp_path, raw_premium_events=events, raw_claim_events=claims
    )
    expected = [
        (c, *min((i, "C0000"), (1000 - i, "C1000"))) for i, c in enumerate(customer_ids)
    ]
    assert collect_sorted_rows(run_fraud_link_distance(spark, data_dir)) == expected


def test_distances_to_suspects_match_bfs(spark, folder):
    graph = CustomerGraph(folder)
    distances = defaultdict(list)
    for event in read_rows(folder, CLAIM.table):
        if FRAUD_REJECTION.items() <= event.items():
            for customer, hops in graph.hops_from(event["customer_id"]).items():
                distances[customer].append((hops, event["customer_id"]))
    expected = [
        (customer, *min(candidates)) for customer, candidates in distances.items()
    ]
    assert (
        sorted(collect_sorted_rows(run_fraud_link_distance(spark, folder)))
        == sorted(expected)
        != []
    )
