"""Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

1. Compute a MinHash signature per text and select one representative per distinct shingle set.
2. Representatives that share an LSH bucket are candidate pairs. Compare their signatures
   incrementally, prune unlikely matches, and group the remaining pairs into connected components.
3. Co-locate the texts of each component and verify its candidates by exact Jaccard similarity.
4. The connected components of the verified links are the duplicate clusters.

Bucket and component sizes are not capped: large ones are split into tiles across tasks, and a text
is sent only to tiles in which it has a candidate. Tasks emit one row per document, not per pair.
Dense groups, such as pages from one template, are verified as cliques and skip pairwise comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    octet_length,
    struct,
    substring,
    xxhash64,
)

from policylake.llm.cliques import find_verified_cliques
from policylake.llm.corpus import (
    MAX_BROADCAST_IDS,
    filter_by_verdicts,
    coalesce_to_empty,
    read_table,
)
from policylake.llm.minhash import (
    HASH_DTYPE,
    ShingleSets,
    MinHashConfig,
    compute_sketches,
)
from policylake.llm.tasks import (
    Batches,
    map_batches,
    split_text_batches,
    select_valid_utf8_texts,
)
from policylake.llm.tiles import (
    TileBatch,
    with_all_target_blocks,
    with_candidate_target_blocks,
    in_tiles,
    plan_block_layouts,
)
from policylake.operators.graph import find_components_from_pairs
from policylake.operators.skew import lookup_join, salted_join
from policylake.sources.folders import delete_staged_tables, staged

_BUCKET_BLOCK_DOCUMENTS = 1_024
_TEXT_BLOCK_DOCUMENTS = 512
_TEXT_BLOCK_SHINGLES = 400_000


def find_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its cluster, ``class_id``, and its link count, ``n_links``.

    A cluster is a connected component of linked documents, identified by its minimum ``doc_id``,
    which is marked ``kept``. ``n_links`` counts every other document at or above the threshold,
    including exact duplicates. Words are not normalized, and texts may be of any length. A text
    shorter than a shingle links only to texts with the same words, so null and empty texts form one
    cluster. The ``n_rows`` rows that share an id count as one document, represented by one
    deterministically chosen text whose hash is ``text_key``. Empty input returns no rows. Rows with
    a null id and extra columns are ignored.
    """
    members, representatives = _select_representatives(docs, similarity)
    buckets = _find_shared_buckets(representatives, similarity)
    with_cliques = _with_cliques(docs, representatives, buckets, similarity)
    link_counts = staged(
        in_tiles(
            _build_candidate_components(docs, with_cliques, buckets, similarity),
            partial(_count_links, similarity),
            "member long, other long, links long",
        ).union(_count_clique_links(with_cliques))
    )
    components = staged(find_components_from_pairs(link_counts))
    cluster_ids = components.groupBy("leader").agg(F.min("member").alias("least"))
    linked = salted_join(components, cluster_ids, ["leader"]).join(
        link_counts.groupBy("member").agg(F.sum("links").alias("links")), "member"
    )
    assignments = staged(
        representatives.join(linked, expr("doc_id = member"), "left").selectExpr(
            "shingle_set",
            "coalesce(least, doc_id) AS class_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    delete_staged_tables(representatives, buckets, link_counts, components)
    return salted_join(members, assignments, ["shingle_set"]).selectExpr(
        "doc_id",
        "class_id",
        "n_links",
        "doc_id = class_id AS kept",
        "n_rows",
        "text_key",
    )


def find_similar_pairs(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return similar pairs as ``doc_id``, a greater ``other_id`` and their exact ``jaccard``.

    Among documents with identical shingle sets, the minimum id is paired with each of the others
    and represents them in all other pairs. Edge cases are handled as in ``find_near_duplicates``.
    """
    members, representatives = _select_representatives(docs, similarity)
    exact_matches = salted_join(
        members.selectExpr("shingle_set", "doc_id AS other_id"),
        representatives,
        ["shingle_set"],
    )
    buckets = _find_shared_buckets(representatives, similarity)
    return in_tiles(
        _build_candidate_components(
            docs, _with_null_clique(representatives), buckets, similarity
        ),
        partial(_list_links, similarity),
        "doc_id long, other_id long, jaccard double",
    ).union(
        exact_matches.filter("doc_id < other_id").select("doc_id", "other_id", lit(1.0))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per cluster, with all columns. Additional texts under an id are unaffected."""
    return filter_by_verdicts(docs, find_near_duplicates(docs, similarity), _text_key())


def _text_key() -> Column:
    """Return a hash that distinguishes different texts with the same id."""
    return xxhash64(coalesce_to_empty("text")).alias("text_key")


def _select_representatives(
    docs: DataFrame, similarity: MinHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's shingle set, and each set's minimum id, ``copies`` and signature."""
    sketches = staged(
        map_batches(
            select_valid_utf8_texts(docs, _text_key()),
            partial(_sketch_batches, similarity),
            "doc_id long, text_key long, shingle_set binary, shingles long, signature binary",
        )
    )
    members = staged(
        sketches.groupBy("doc_id")
        .agg(
            F.min(struct("shingle_set", "text_key")).alias("text"),
            count("*").alias("n_rows"),
        )
        .select("doc_id", "text.*", "n_rows")
    )
    shingle_sets = (
        members.groupBy("shingle_set")
        .agg(
            F.min(struct("doc_id", "text_key")).alias("first"),
            count("*").alias("copies"),
        )
        .select("shingle_set", "first.*", "copies")
    )
    signatures = sketches.groupBy("shingle_set").agg(
        first("signature").alias("signature"), F.max("shingles").alias("shingles")
    )
    representatives = staged(shingle_sets.join(signatures, "shingle_set"))
    delete_staged_tables(sketches)
    return members, representatives


def _join_texts(docs: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``text`` of the given representatives."""
    texts = select_valid_utf8_texts(docs, _text_key())
    join_keys = ["doc_id", "text_key"]
    matched = lookup_join(
        texts,
        representatives.select(*join_keys),
        join_keys,
        "left_semi",
        MAX_BROADCAST_IDS // 2,
    )
    return matched.select("doc_id", "text")


def _lsh_buckets(similarity: MinHashConfig) -> Column:
    """Return an array of LSH bucket keys, one per signature band."""
    band_bytes = similarity.band_hashes * HASH_DTYPE.itemsize
    bucket_keys = (
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(similarity.bands)
    )
    return array(*bucket_keys)


def _explode_buckets(
    representatives: DataFrame, similarity: MinHashConfig, *columns: str
) -> DataFrame:
    bucket = explode(_lsh_buckets(similarity)).alias("group")
    return representatives.select("doc_id", *columns, bucket)


def _find_shared_buckets(
    representatives: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the key (``group``) and size (``load``) of buckets with multiple representatives."""
    return staged(
        _explode_buckets(representatives, similarity)
        .groupBy("group")
        .agg(count("*").alias("load"), bit_xor(xxhash64("doc_id")).alias("company"))
        .filter("load > 1")
        # Near duplicates share many buckets, so deduplicate buckets with identical members.
        .groupBy("load", "company")
        .agg(F.min("group").alias("group"))
        .drop("company")
    )


def _with_null_clique(representatives: DataFrame) -> DataFrame:
    return representatives.withColumn("clique", lit(None).cast("long"))


def _with_cliques(
    docs: DataFrame,
    representatives: DataFrame,
    buckets: DataFrame,
    similarity: MinHashConfig,
) -> DataFrame:
    """Add each representative's ``clique`` within its largest bucket, or null if it has none."""
    hot_buckets = buckets.filter(col("load") > _BUCKET_BLOCK_DOCUMENTS)
    if hot_buckets.isEmpty():
        return _with_null_clique(representatives)
    entries = _explode_buckets(representatives, similarity, "text_key")
    hot_entries = lookup_join(entries, hot_buckets, ["group"]).withColumnRenamed(
        "group", "crowd"
    )
    largest_bucket = F.max(struct("load", "crowd"))["crowd"].alias("crowd")
    assignments = staged(hot_entries.groupBy("doc_id", "text_key").agg(largest_bucket))
    cliques = find_verified_cliques(
        _join_texts(docs, assignments).join(assignments, "doc_id"),
        hot_entries,
        similarity,
    )
    return staged(representatives.join(cliques, "doc_id", "left"))


def _count_clique_links(representatives: DataFrame) -> DataFrame:
    """Count each clique member's links to the other members and their exact duplicates."""
    members = representatives.filter("clique IS NOT NULL").select(
        "doc_id", "clique", "copies"
    )
    totals = members.groupBy("clique").agg(F.sum("copies").alias("total"))
    return salted_join(members, totals, ["clique"]).selectExpr(
        "doc_id AS member", "clique AS other", "total - copies AS links"
    )


def _build_spanning_edges(
    representatives: DataFrame, buckets: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return a reduced edge set with the same connectivity as the pairs that survive pruning."""
    entries = _explode_buckets(representatives, similarity, "clique")
    layouts = staged(
        plan_block_layouts(
            buckets, entries.withColumn("load", lit(1)), _BUCKET_BLOCK_DOCUMENTS
        )
    )
    signatures = representatives.selectExpr(
        "doc_id", "signature", "length(signature) AS bytes"
    )
    with_layouts = lookup_join(
        entries, layouts, ["group"], max_rows=MAX_BROADCAST_IDS // 2
    )
    return in_tiles(
        with_all_target_blocks(with_layouts.join(signatures, "doc_id")),
        partial(_connect_candidates, similarity),
        "member long, other long",
    )


def _build_candidate_components(
    docs: DataFrame,
    representatives: DataFrame,
    buckets: DataFrame,
    similarity: MinHashConfig,
) -> DataFrame:
    """Group texts by connected component of the pruned candidate graph, ready for tiling."""
    load = greatest("shingles", lit(_TEXT_BLOCK_SHINGLES // _TEXT_BLOCK_DOCUMENTS))
    members = staged(
        find_components_from_pairs(
            _build_spanning_edges(representatives, buckets, similarity)
        )
        .toDF("doc_id", "group")
        .join(representatives, "doc_id")
        .select(
            "doc_id",
            "text_key",
            "group",
            "clique",
            "copies",
            "signature",
            load.alias("load"),
        )
    )
    component_loads = members.groupBy("group").agg(F.sum("load").alias("load"))
    layouts = plan_block_layouts(component_loads, members, _TEXT_BLOCK_SHINGLES)
    with_layouts = staged(salted_join(members.drop("load"), layouts, ["group"]))
    delete_staged_tables(members)
    return (
        _join_texts(docs, with_layouts)
        .join(
            with_candidate_target_blocks(
                with_layouts.drop("text_key"), _lsh_buckets(similarity)
            ),
            "doc_id",
        )
        .withColumn("bytes", octet_length("text"))
    )


def _sketch_batches(similarity: MinHashConfig, batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        key_columns = {name: batch[name] for name in ("doc_id", "text_key")}
        yield pa.record_batch(key_columns | compute_sketches(batch["text"], similarity))


def _connect_candidates(similarity: MinHashConfig, tiles: TileBatch) -> Batches:
    signatures = similarity.signature_rows(tiles.rows["signature"])
    for pairs in tiles.pairs():
        tiles.join(*similarity.hopeful_pairs(signatures, *tiles.apart(*pairs)))
    root_ids = tiles.anchors()
    edges = pa.record_batch({"member": tiles.doc_ids, "other": root_ids})
    yield edges.filter(root_ids != tiles.doc_ids)


def _verify_pairs(
    similarity: MinHashConfig, tiles: TileBatch
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices and exact Jaccard similarity of candidates that meet the threshold."""
    signatures = similarity.signature_rows(tiles.rows["signature"])
    shingle_sets = ShingleSets(tiles.rows["text"], similarity.shingle_words)
    for pairs in tiles.pairs():
        left, right = similarity.hopeful_pairs(signatures, *pairs)
        jaccard = shingle_sets.jaccard(left, right)
        is_match = jaccard >= similarity.threshold
        yield left[is_match], right[is_match], jaccard[is_match]


def _count_links(similarity: MinHashConfig, tiles: TileBatch) -> Batches:
    copies = tiles.rows["copies"].to_numpy()
    link_counts = np.zeros_like(copies)
    for left, right, _ in _verify_pairs(similarity, tiles):
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        tiles.join(left, right)
    batch = pa.record_batch(
        {"member": tiles.doc_ids, "other": tiles.anchors(), "links": link_counts}
    )
    yield batch.filter(link_counts > 0)


def _list_links(similarity: MinHashConfig, tiles: TileBatch) -> Batches:
    for left, right, jaccard in _verify_pairs(similarity, tiles):
        lower_ids, higher_ids = np.sort(
            [tiles.doc_ids[left], tiles.doc_ids[right]], axis=0
        )
        yield pa.record_batch(
            {"doc_id": lower_ids, "other_id": higher_ids, "jaccard": jaccard}
        )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate cluster and link count of every document."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "n_rows", "text_key"
    )
