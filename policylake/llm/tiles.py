"""Pairwise document comparison within groups of any size.

Each group is hash-partitioned into blocks of bounded size. A tile is one block or a pair of blocks,
and is processed by a single task. Each document pair is compared in at most one tile, and the pairs
themselves are never shuffled.

Members of the same ``clique`` do not need to be compared. A group's largest clique is therefore
assigned to "closed" blocks with negative ids, which are paired only with the "open" blocks that
hold all other members.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from policylake.llm.tasks import Batches, map_batches, concat_ranges, slice_by_size
from policylake.operators.skew import salted_join

_TILE_KEY = ("group", "low", "high")
_MAX_PAIRS_PER_BATCH = 1 << 16
_MAX_BYTES_PER_BATCH = 1 << 20


class TileBatch:
    """The ``rows`` of one or more complete tiles, with a union-find of their connected components."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.rows = rows
        self.doc_ids = rows["doc_id"].to_numpy()
        self._roots = np.arange(len(rows))

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of all candidate pairs in these tiles, in bounded chunks."""
        block, low, high = (
            self.rows[name].to_numpy() for name in ("block", "low", "high")
        )
        tile_ends, block_ends = (
            _run_ends(self.rows, key) for key in (_TILE_KEY, (*_TILE_KEY, "block"))
        )
        right_starts = np.where(low == high, np.arange(len(block)) + 1, block_ends)
        pair_counts = tile_ends - right_starts
        cliques = self.rows["clique"].to_numpy()
        for row_slice in slice_by_size(pair_counts, _MAX_PAIRS_PER_BATCH):
            left = np.repeat(
                np.arange(row_slice.start, row_slice.stop), pair_counts[row_slice]
            )
            right = concat_ranges(right_starts[row_slice], pair_counts[row_slice])
            is_cross_clique = cliques[left] != cliques[right]
            yield left[is_cross_clique], right[is_cross_clique]

    def apart(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose rows are still in different components."""
        is_disconnected = self._roots[left] != self._roots[right]
        return left[is_disconnected], right[is_disconnected]

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            pair_roots = self._roots[left], self._roots[right]
            np.minimum.at(self._roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            left, right = self.apart(left, right)

    def anchors(self) -> np.ndarray:
        """Return the minimum ``doc_id`` in each row's connected component."""
        min_doc_ids = self.doc_ids.copy()
        np.minimum.at(min_doc_ids, self._roots, self.doc_ids)
        return min_doc_ids[self._roots]


def plan_block_layouts(
    groups: DataFrame, members: DataFrame, block_capacity: int
) -> DataFrame:
    """Compute the block ``layout`` for each ``group`` that is not a single clique.

    Both inputs need a ``load`` column. Each block holds a load of roughly ``block_capacity``.
    """
    largest_cliques = (
        members.filter("clique IS NOT NULL")
        .groupBy("group", "clique")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(F.max(struct("load", "clique")).alias("largest"))
    )
    total_load = col("load")
    closed_load = coalesce("largest.load", lit(0))
    layout = struct(
        "largest.clique",
        ceil(closed_load / block_capacity).alias("closed"),
        ceil((total_load - closed_load) / block_capacity).alias("open"),
    )
    groups_to_compare = groups.join(largest_cliques, "group", "left").filter(
        total_load > closed_load
    )
    return groups_to_compare.select("group", layout.alias("layout"))


def _block_id() -> Column:
    doc_hash = xxhash64("doc_id")
    is_closed = expr("clique = layout.clique")
    return when(is_closed, -1 - pmod(doc_hash, "layout.closed")).otherwise(
        pmod(doc_hash, "layout.open")
    )


def _comparable_blocks() -> Column:
    return expr(
        "sequence(if(clique = layout.clique, 0, -layout.closed), layout.open - 1)"
    )


def with_all_target_blocks(members: DataFrame) -> DataFrame:
    """Add a ``facing`` column with the blocks needed to compare each member to its whole group."""
    return members.withColumn("facing", _comparable_blocks())


def with_candidate_target_blocks(members: DataFrame, buckets: Column) -> DataFrame:
    """Like ``with_all_target_blocks``, but limited to blocks sharing one of a member's ``buckets``.

    The cost of a long chain then scales with its candidate pairs rather than quadratically with
    its length. Each member must appear exactly once in ``members``.
    """
    large_group_members = members.filter("layout.open + layout.closed > 2")
    if large_group_members.isEmpty():
        return with_all_target_blocks(members)
    join_keys = ["group", "bucket", "is_open"]
    is_open = col("block") >= 0
    member_buckets = large_group_members.select(
        "doc_id", "group", _block_id().alias("block"), explode(buckets).alias("bucket")
    )
    # Open blocks are targets for all members; closed blocks only for members of open blocks.
    blocks_by_bucket = (
        member_buckets.withColumn(
            "is_open", explode(array_distinct(array(lit(True), ~is_open)))
        )
        .groupBy(*join_keys)
        .agg(collect_set("block").alias("blocks"))
    )
    candidate_blocks = (
        salted_join(
            member_buckets.withColumn("is_open", is_open), blocks_by_bucket, join_keys
        )
        .groupBy("doc_id")
        .agg(array_distinct(flatten(collect_list("blocks"))).alias("facing"))
    )
    target_blocks = coalesce("facing", _comparable_blocks())
    return members.join(candidate_blocks, "doc_id", "left").withColumn(
        "facing", target_blocks
    )


def in_tiles(
    members: DataFrame, compare: Callable[[TileBatch], Batches], schema: str
) -> DataFrame:
    """Partition ``members`` into tiles and apply ``compare`` to them.

    Expects the columns ``doc_id``, ``clique`` (nullable), ``group``, ``layout``, ``facing`` (target
    blocks) and ``bytes`` (member size). Duplicate members are processed only once.
    """
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiled_members = (
        members.withColumn("block", _block_id())
        .withColumn("clique", coalesce("clique", "doc_id"))
        .withColumn("facing", explode("facing"))
        .withColumns(
            {"low": least("block", "facing"), "high": greatest("block", "facing")}
        )
        .drop("layout", "facing")
        # Fix the partition count so AQE cannot coalesce by size: tiles are small but slow to process.
        .repartition(num_partitions, *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block", "doc_id")
    )
    return map_batches(tiled_members, partial(_compare_tiles, compare), schema)


def _run_start_mask(rows: pa.RecordBatch, key_columns: tuple[str, ...]) -> np.ndarray:
    values = np.stack([rows[name].to_numpy() for name in key_columns])
    return np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0))


def _run_ends(rows: pa.RecordBatch, key_columns: tuple[str, ...]) -> np.ndarray:
    is_run_start = _run_start_mask(rows, key_columns)
    return np.append(np.flatnonzero(is_run_start), len(rows))[np.cumsum(is_run_start)]


def _compare_tiles(
    compare: Callable[[TileBatch], Batches], batches: Batches
) -> Batches:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        rows = rows.filter(_run_start_mask(rows, (*_TILE_KEY, "doc_id")))
        tile_starts = np.flatnonzero(_run_start_mask(rows, _TILE_KEY))
        tile_sizes = np.add.reduceat(rows["bytes"].to_numpy(), tile_starts)
        for tiles in slice_by_size(tile_sizes[:-1], _MAX_BYTES_PER_BATCH):
            yield from compare(
                TileBatch(rows[tile_starts[tiles.start] : tile_starts[tiles.stop]])
            )
        pending = [rows[tile_starts[-1] :]]
    for rows in pending:
        yield from compare(TileBatch(rows))
