"""URL filtering by rules and link-graph propagation, in DataFrame expressions only.

URLs that match a rule take its verdict. The rest are classified by host reputation. Trust
propagates from trusted hosts along outbound links by personalised PageRank (Gyöngyi et al., 2004).
Distrust propagates backwards from blocked hosts to the hosts that link to them. It is split across
inbound links, so a high in-degree dilutes it. Exposure is independent of in-degree: it is the
probability that a random walk along a host's outbound links reaches a blocked seed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    startswith,
    struct,
    substring_index,
    translate,
    when,
)

from policylake.functions.binding import let
from policylake.llm.corpus import select_rows_with_id, coalesce_to_empty, read_table
from policylake.operators.skew import HotKeys, lookup_join, salted_join
from policylake.sources.folders import delete_staged_tables, staged

DEFAULT_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
)


@dataclass(frozen=True)
class ReputationConfig:
    """Settings for seed selection, reputation propagation and the blocking threshold.

    A host is a blocked seed if its name contains one of ``blocked_words`` or the rules block most
    of its pages. Otherwise it is a trusted seed if they allow most. Scores are normalised to one
    unit per seed, and propagation stops once the remaining fraction is at most ``tolerance``.
    A host is blocked if its distrust or exposure reaches ``min_distrust`` and exceeds its trust.
    Trust weights each visit by ``1 - damping``, so exposure gets the same weight when compared.
    """

    blocked_words: Sequence[str] = (
        "ads",
        "adult",
        "bets",
        "casino",
        "pills",
        "porn",
        "spam",
    )
    damping: float = 0.85
    tolerance: float = 0.01
    min_distrust: float = 0.05


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of rules from (verdict, host, path prefix) tuples."""
    rows = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    return (
        spark.range(1, numPartitions=1)
        .select(explode(rows).alias("rule"))
        .selectExpr("rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _extract_host() -> Column:
    return _lower_ascii(
        regexp_extract(coalesce_to_empty("url"), _URL_PATTERN, 1)
    ).alias("host")


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct ``host`` to ``target`` edges of the link graph, excluding self-links."""
    linked_hosts = array_distinct(
        regexp_extract_all(coalesce_to_empty("html"), lit(_LINKED_HOST_PATTERN), 1)
    )
    return (
        pages.select(_extract_host(), explode(linked_hosts).alias("target"))
        .withColumn("target", _lower_ascii(col("target")))
        .filter("host != '' AND host != target")
        .distinct()
    )


def propagate_reputation(
    links: DataFrame, seeds: DataFrame, config: ReputationConfig = ReputationConfig()
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``exposure`` for each ``host`` reachable from ``seeds``.

    ``seeds`` has ``host`` and ``trusted`` columns. Each iteration advances all walks one hop in a
    single join. Trust or distrust that reaches a dangling node restarts at a seed, which only
    rescales the scores and so is applied once, at the end. Exposure is 1 for a blocked seed; for
    any other host it is ``damping`` times the mean exposure of the hosts that it links to.
    """
    join_keys = ["walk", "host"]
    walk_expr = (
        "explode(if(trusted, array('trust'), array('distrust', 'exposure'))) AS walk"
    )
    frontiers = [staged(seeds.select(expr(walk_expr), "host", lit(1.0).alias("mass")))]

    edges = links.selectExpr("'trust' AS walk", "host", "target").union(
        links.selectExpr("'distrust'", "target", "host")
    )
    edge_weights = edges.groupBy(*join_keys).agg(
        (config.damping / count("*")).alias("share")
    )
    weighted_edges = staged(salted_join(edges, edge_weights, join_keys))
    # Exposure uses the trust edges reversed, with equal weights, but never enters a blocked seed.
    blocked_seeds = frontiers[0].filter("walk = 'exposure'").select("host")
    forward_edges = salted_join(
        weighted_edges.filter("walk = 'trust'"), blocked_seeds, ["host"], "left_anti"
    )
    exposure_edges = staged(
        forward_edges.selectExpr(
            "'exposure' AS walk", "target AS host", "host AS target", "share"
        )
    )
    edges = weighted_edges.unionByName(exposure_edges)
    hot_keys = HotKeys.of(edges, join_keys)

    for _ in range(math.ceil(math.log(config.tolerance, config.damping))):
        contributions = hot_keys.join(edges, frontiers[-1]).groupBy(
            "walk", col("target").alias("host")
        )
        frontiers.append(
            staged(contributions.agg(F.sum(col("mass") * col("share")).alias("mass")))
        )
        if frontiers[-1].isEmpty():
            break

    def sum_mass(walk: str, scale: float = 1.0) -> Column:
        return (expr(f"coalesce(sum(if(walk = '{walk}', mass, 0)), 0)") * scale).alias(
            walk
        )

    def sum_trust_and_distrust(
        trust_scale: float = 1.0, distrust_scale: float = 1.0
    ) -> list[Column]:
        return [sum_mass("trust", trust_scale), sum_mass("distrust", distrust_scale)]

    visits = reduce(lambda left, right: left.union(right), frontiers)
    seed_totals = frontiers[0].agg(*sum_trust_and_distrust()).first()
    visit_totals = visits.agg(*sum_trust_and_distrust()).first()
    scales = (
        seed_total / (visit_total or 1)
        for seed_total, visit_total in zip(seed_totals, visit_totals)
    )
    scores = staged(
        visits.groupBy("host").agg(
            *sum_trust_and_distrust(*scales), sum_mass("exposure")
        )
    )
    delete_staged_tables(weighted_edges, exposure_edges, *frontiers)
    return scores


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching ``rule`` and its ``verdict`` to each URL."""
    (max_labels,) = rules.selectExpr(
        "coalesce(max(size(split(host, '[.]'))), 1)"
    ).first()
    domains = (
        substring_index("host", ".", -num_labels)
        for num_labels in range(1, max_labels + 1)
    )
    hosts = urls.select("host").distinct()
    hosts = hosts.withColumn("domain", explode(array_distinct(array(*domains))))
    candidate_rules = rules.selectExpr(
        "host AS domain",
        "struct(length(host || path) AS length, verdict, host || path AS rule, path) AS offer",
    )
    host_rules = staged(
        lookup_join(hosts, candidate_rules, ["domain"])
        .groupBy("host")
        .agg(collect_set("offer").alias("offers"))
    )
    matching_rules = F.filter("offers", lambda rule: startswith("path", rule["path"]))
    best_match = let(
        array_max(matching_rules), lambda best: struct(best["rule"], best["verdict"])
    )
    return salted_join(urls, host_rules, ["host"], "left").select(
        *urls.columns, inline(array(best_match)).alias("rule", "verdict")
    )


def _select_seed_hosts(
    urls_with_rules: DataFrame, config: ReputationConfig
) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("*")

    blocked_words = lit(list(config.blocked_words)).cast("array<string>")
    is_blocked = arrays_overlap(split("host", "[^a-z]+"), blocked_words) | has_majority(
        "block"
    )
    is_trusted = when(is_blocked, False).when(has_majority("allow"), True)
    hosts = urls_with_rules.filter("host != ''").groupBy("host")
    return hosts.agg(is_trusted.alias("trusted")).filter("trusted IS NOT NULL")


def _is_distrusted(config: ReputationConfig) -> Column:
    def is_blocked_by(score_col: str, weight: float) -> Column:
        return (col(score_col) >= config.min_distrust) & (
            weight * col(score_col) > col("trust")
        )

    return is_blocked_by("distrust", 1.0) | is_blocked_by(
        "exposure", 1 - config.damping
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, config: ReputationConfig = ReputationConfig()
) -> DataFrame:
    """Return each page's ``host``, ``path``, ``rule``, ``verdict`` and host reputation scores.

    ``rules`` has the schema of ``create_rule_table``. A rule matches URLs on its host or any
    subdomain by path prefix. The longest match wins, and ties go to a blocking rule. A URL that is
    null or lacks ``://`` has an empty host and path and is allowed, as is a host whose trust ties
    with its distrust or weighted exposure. Null HTML has no links. Duplicate rows are preserved,
    and empty input gives empty output. URLs and pages are never truncated. Rows without an id get
    no verdict, and extra columns are ignored.
    """
    path = regexp_extract(coalesce_to_empty("url"), _URL_PATTERN, 2).alias("path")
    urls_with_rules = staged(
        _match_rules(
            select_rows_with_id(pages, "page_id", _extract_host(), path), rules
        )
    )
    scores = propagate_reputation(
        staged(extract_host_links(pages)),
        _select_seed_hosts(urls_with_rules, config),
        config,
    )
    is_distrusted = _is_distrusted(config)
    return (
        lookup_join(urls_with_rules, scores, ["host"], "left")
        .fillna(0.0, ["trust", "distrust", "exposure"])
        .withColumn(
            "verdict", coalesce("verdict", when(is_distrusted, "block"), lit("allow"))
        )
        .select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
    )


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, by rule or by host reputation."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, DEFAULT_RULES)
    )
