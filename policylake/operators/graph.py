"""Connected components and shortest paths over a bipartite membership graph.

A membership table has one distinct row (link) per ``member`` and ``hub``; members of the same hub
are neighbours. Hubs are never expanded into all member pairs, so they can be arbitrarily large.
Each iteration is written to the shared work folder to truncate lineage and survive executor loss.
"""

from collections import defaultdict
from itertools import chain, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from policylake.operators.skew import HotKeys, salted_join
from policylake.sources.folders import delete_staged_tables, staged, work_folder

# At or above this link count, shuffling the links costs more than staging another small table.
_MANY_LINKS = 1_000_000
# Avoid writing a small file per partition in the final iterations, when few edges remain.
_MIN_EDGES_PER_TASK = 5_000
# Computing connected components costs roughly this many breadth-first search iterations.
_SHALLOW_HOPS = 16
_TASK_LINKS = 500_000


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Label each ``member`` that has a neighbour with the ``leader`` of its connected component."""
    min_member_per_hub = _aggregate_shared_hubs(
        memberships, F.min("member").alias("other")
    )
    return find_components_from_pairs(
        salted_join(memberships, min_member_per_hub, ["hub"])
    )


def find_components_from_pairs(pairs: DataFrame) -> DataFrame:
    """Like ``find_connected_components``, but for an edge list of ``member`` and ``other``.

    Each iteration contracts every node into a neighbour, alternating between the smallest one,
    which collapses a star in one step, and one chosen by a reseeded hash (Bögeholz et al., 2020),
    which shrinks even a long path by a constant fraction. Fully contracted components drop out, so
    the total cost is only slightly more than that of the first iteration.
    """
    edges = staged(_build_edges(pairs))
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leader_mappings = []
    while edge_count := edges.count():
        num_tasks = min(edge_count // _MIN_EDGES_PER_TASK + 1, num_partitions)
        leader_mappings.append(
            staged(
                _select_leaders(edges, seed=len(leader_mappings)).coalesce(num_tasks)
            )
        )
        contracted_edges = edges
        for endpoint_col in ("member", "other"):
            hot_nodes = HotKeys.of(edges, [endpoint_col], row_count=edge_count)
            contracted_edges = _replace_with_leaders(
                contracted_edges, hot_nodes, leader_mappings[-1]
            )
        previous_edges = edges
        edges = staged(_build_edges(contracted_edges).coalesce(num_tasks))
        delete_staged_tables(previous_edges)

    leaders = (
        leader_mappings.pop() if leader_mappings else edges.toDF("member", "leader")
    )
    for mapping in reversed(leader_mappings):
        leaders = _replace_with_leaders(
            mapping, HotKeys.of(mapping, ["leader"]), leaders
        )
    return leaders


def _aggregate_shared_hubs(memberships: DataFrame, *aggregates: Column) -> DataFrame:
    hub_stats = memberships.groupBy("hub").agg(
        F.count("*").alias("members"), *aggregates
    )
    return hub_stats.filter("members > 1").drop("members")


def _build_edges(pairs: DataFrame) -> DataFrame:
    endpoint_exprs = (
        "least(member, other) AS member",
        "greatest(member, other) AS other",
    )
    return pairs.filter("member != other").selectExpr(*endpoint_exprs).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest sort key among itself and its neighbours."""

    def sort_key(endpoint_col: str) -> Column:
        priority = xxhash64(lit(seed), endpoint_col) if seed % 2 else lit(0)
        return struct(priority.alias("number"), col(endpoint_col).alias("node"))

    endpoints = explode(array("member", "other"))
    return (
        edges.select(
            endpoints.alias("node"),
            least(sort_key("member"), sort_key("other")).alias("lot"),
        )
        .groupBy(col("node").alias("member"))
        .agg(F.min("lot")["node"].alias("leader"))
    )


def _replace_with_leaders(
    df: DataFrame, hot_nodes: HotKeys, leaders: DataFrame
) -> DataFrame:
    """Replace each node in the key column of ``hot_nodes`` with its leader, if it has one."""
    (node_col,) = hot_nodes.key
    joined_df = hot_nodes.join(
        df, leaders.selectExpr(f"member AS {node_col}", "leader AS new"), "left"
    )
    return joined_df.withColumn(node_col, coalesce("new", node_col)).select(*df.columns)


def find_nearest_origins(memberships: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the nearest ``origin`` and its distance in ``hops`` for each reachable ``member``.

    Runs a multi-source breadth-first search (BFS) from ``origins`` with no depth limit. Ties go to
    the smallest origin. Each hop takes one iteration, which suits large components with short
    paths. If the search is unfinished after ``_SHALLOW_HOPS``, each component that fits in a task
    is searched to completion in memory, and only the larger ones continue iterating.
    """
    spark = memberships.sparkSession
    links = staged(
        salted_join(memberships, _aggregate_shared_hubs(memberships), ["hub"])
    )
    link_count = links.count()
    hot_members = HotKeys.of(links, ["member"], row_count=link_count)
    hot_hubs = HotKeys.of(links, ["hub"], row_count=link_count)

    search_dir = work_folder(spark, "search")
    next_frontier = (
        origins.select("member").distinct().withColumn("origin", col("member"))
    )
    reader = spark.read.schema(next_frontier.schema)
    frontier_paths, deep_results = [], None
    for hops in count():
        frontier_paths.append(f"{search_dir}/hops={hops}")
        next_frontier.write.parquet(frontier_paths[-1])
        frontier = reader.parquet(frontier_paths[-1])
        if frontier.isEmpty():
            visited = reader.parquet(search_dir).select(
                "member", col("hops").cast("int"), "origin"
            )
            return visited if deep_results is None else visited.union(deep_results)
        if hops == _SHALLOW_HOPS:
            deep_results, links = _search_small_components(
                links, reader.parquet(frontier_paths[0])
            )
            deep_results = deep_results.filter(col("hops") > hops)
        min_origin = F.min("origin").alias("origin")
        hubs = hot_members.join(links, frontier).groupBy("hub").agg(min_origin)
        if link_count >= _MANY_LINKS:
            # Staging gives Spark size statistics, so it can broadcast the hubs when they are small
            # enough and avoid shuffling the links.
            hubs = staged(hubs)
        neighbours = hot_hubs.join(links, hubs).groupBy("member").agg(min_origin)
        # The graph is undirected, so any visited neighbour is in one of the last two frontiers.
        next_frontier = neighbours.join(
            reader.parquet(*frontier_paths[-2:]), "member", "left_anti"
        )


def _search_small_components(
    links: DataFrame, origins: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Run an in-memory BFS on each component with at most ``_TASK_LINKS`` links.

    Returns the search results and the links of the larger components. Components without an origin
    are excluded from both.
    """
    components = find_connected_components(links).join(origins, "member", "left")
    labelled_links = staged(salted_join(links, components, ["member"]))
    component_stats = labelled_links.groupBy("leader").agg(
        F.count("*").alias("size"), F.count("origin").alias("seeds")
    )
    links_with_stats = salted_join(
        labelled_links, component_stats.filter("seeds > 0"), ["leader"]
    )

    def run_bfs(component: pa.Table) -> pa.Table:
        hubs_by_member = defaultdict(list)
        members_by_hub = defaultdict(list)
        visited = {}
        for link in component.to_pylist():
            hubs_by_member[link["member"]].append(link["hub"])
            members_by_hub[link["hub"]].append(link["member"])
            if link["origin"] is not None:
                visited[link["member"]] = 0, link["origin"]
        # The queue stays sorted by (hops, origin), so the first visit to a node is optimal.
        queue = sorted(visited)
        for member in queue:
            hops, origin = visited[member]
            for neighbour in chain.from_iterable(
                members_by_hub.pop(hub, ()) for hub in hubs_by_member[member]
            ):
                if neighbour not in visited:
                    visited[neighbour] = hops + 1, origin
                    queue.append(neighbour)
        hops, nearest_origins = zip(*visited.values())
        dtype = component["member"].type
        columns = (
            pa.array(list(visited), dtype),
            pa.array(hops, pa.int32()),
            pa.array(nearest_origins, dtype),
        )
        return pa.table(list(columns), ["member", "hops", "origin"])

    schema = origins.selectExpr("member", "0 AS hops", "origin").schema.toNullable()
    is_small = col("size") <= _TASK_LINKS
    return (
        links_with_stats.filter(is_small)
        .groupBy("leader")
        .applyInArrow(run_bfs, schema),
        staged(links_with_stats.filter(~is_small).select(*links.columns)),
    )
