"""Test URL rules against reference SQL and reputation against exact PageRank. Hosts are fictional."""

import random

import numpy as np
import pytest

from policylake.llm import url_filter
from policylake.llm.url_filter import (
    DEFAULT_RULES,
    ReputationConfig,
    create_rule_table,
    classify_urls,
)
from tests.llm.support import frame, records, query_sql_records, write_corpus

URLS = [
    None,
    "",
    "example.org/es/",
    "http://",
    "http://org",
    "http://org/",
    "HTTPS://WWW.Example.ORG/es/x?y#z",
    "http://example.org/ES/",
    "http://example.org/en/12",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://a.com?x=/de/",
    "http://É.com/de/\n://b.org/",
    f"http://{'a.' * 5_000}com/fr/",
]


def page(page_id: int | None, url: str | None, *linked_hosts: str) -> dict:
    html = "".join(
        f"<A class=x HREF='https://{host}/p'>link</a>" for host in linked_hosts
    )
    return {"page_id": page_id, "url": url, "html": html or None}


def assert_follows_rules(actual: list[dict], data_dir: str) -> None:
    expected = query_sql_records("url_rules", data_dir)
    for row, expected_row in zip(actual, expected, strict=True):
        assert row["verdict"] in ("allow", "block")
        assert (
            expected_row | {"verdict": expected_row["verdict"] or row["verdict"]}
        ).items() <= row.items()


def test_sample_verdicts_match_sql_rules(spark, sample_dir):
    actual = records(url_filter.run_url_verdicts(spark, sample_dir), "page_id")
    assert_follows_rules(actual, sample_dir)


def test_edge_case_url_verdicts_match_sql_rules(spark, as_if_large, tmp_path):
    pages = [page(*row) for row in enumerate(URLS)]
    pages_df = frame(spark, [*pages, pages[-1], page(None, "http://org/")], "pages")
    *actual, duplicate = records(
        classify_urls(pages_df, create_rule_table(spark, DEFAULT_RULES)), "page_id"
    )
    assert_follows_rules(actual, write_corpus(tmp_path, pages=pages))
    assert duplicate == actual[-1] and actual[0]["verdict"] == "allow"


def test_host_linking_to_blocked_host_is_blocked_unless_trusted(spark):
    outlinks = {
        "library.org": ["paper.net"],
        "paper.net": ["casino.net"],
        "tout.net": ["CASINO.net", "tout.net"],
        "feeder.net": ["tout.net"],
        "casino.net": ["victim.net"],
        "victim.net": [],
    }
    pages = [
        page(n, f"http://{host}/", *links)
        for n, (host, links) in enumerate(outlinks.items())
    ]
    verdicts_df = classify_urls(
        frame(spark, pages, "pages"), create_rule_table(spark, DEFAULT_RULES)
    )
    blocked = {row.host for row in verdicts_df.filter("verdict = 'block'").collect()}
    assert blocked == {"casino.net", "tout.net", "feeder.net"}


def test_blocks_all_hosts_in_large_link_farm(spark):
    link_farm = {f"tout{n}.net": ["casino.net"] for n in range(3_000)}
    benign_hosts = [f"reader{n}.net" for n in range(100)]
    outlinks = link_farm | {
        "casino.net": [],
        "feeder.net": ["tout0.net"],
        "library.org": ["paper.net", "directory.net"],
        "paper.net": ["casino.net"],
        "directory.net": ["tout1.net", *benign_hosts],
        "portal.net": ["casino.net", *benign_hosts],
    }
    pages = [
        page(n, f"http://{host}/", *links)
        for n, (host, links) in enumerate(outlinks.items())
    ]
    verdicts_df = classify_urls(
        frame(spark, pages, "pages"), create_rule_table(spark, DEFAULT_RULES)
    )
    blocked = {row.host for row in verdicts_df.filter("verdict = 'block'").collect()}
    assert blocked == {"casino.net", "feeder.net", *link_farm}


def test_exposure_is_hitting_probability_of_blocked_seeds(spark):
    actual = url_filter.propagate_reputation(
        spark.sql(
            "FROM VALUES (1, 0), (2, 1), (3, 2), (3, 0), (3, 4) links(host, target)"
        ),
        spark.sql("FROM VALUES (0, false), (1, false) seeds(host, trusted)"),
    ).collect()
    expected = {0: 1, 1: 1, 2: 0.85, 3: 0.85 * (0.85 + 1 + 0) / 3}
    assert {row.host: row.exposure for row in actual} == pytest.approx(expected)


def test_reputation_matches_forward_and_reverse_personalized_pagerank(spark):
    rng = random.Random(3)
    config = ReputationConfig(damping=0.3, tolerance=0.001)
    edges = {tuple(rng.sample(range(12), 2)) for _ in range(25)} | {
        (n, 0) for n in range(1, 9)
    }
    seeds = {True: [1, 2], False: [0]}
    actual = url_filter.propagate_reputation(
        spark.sql(f"FROM VALUES {str(edges)[1:-1]} links(host, target)"),
        spark.sql("FROM VALUES (1, true), (2, true), (0, false) seeds(host, trusted)"),
        config,
    ).collect()

    for trusted, column in ((True, "trust"), (False, "distrust")):
        adjacency = np.zeros((12, 12))
        restart = np.isin(range(12), seeds[trusted]).astype(float)
        for edge in edges:
            adjacency[edge if trusted else edge[::-1]] = 1
        adjacency[adjacency.sum(axis=1) == 0] = restart
        transition = (adjacency / adjacency.sum(axis=1, keepdims=True)).T
        expected = np.linalg.solve(
            np.eye(12) - config.damping * transition, (1 - config.damping) * restart
        )
        scores = {row.host: row[column] for row in actual}
        assert [scores.get(host, 0) for host in range(12)] == pytest.approx(
            expected, abs=0.002
        )


def test_empty_input_and_rules_return_no_rows(spark):
    assert classify_urls(
        frame(spark, [], "pages"), create_rule_table(spark, [])
    ).isEmpty()
