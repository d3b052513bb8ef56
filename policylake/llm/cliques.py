"""Detection of cliques of provably similar documents without pairwise comparison.

Jaccard distance satisfies the triangle inequality, so two documents are near-duplicates if both are
within half the maximum distance of the same shingle set. That consensus set (``core``) is built by
majority vote over a sample of a large bucket (``crowd``). A poor consensus set only leaves more
pairs to compare; it never changes the result.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    explode,
    row_number,
    sha2,
    size,
    sort_array,
    to_json,
    xxhash64,
)

from policylake.llm.minhash import MinHashConfig, hash_shingle_sets
from policylake.llm.tasks import Batches, map_batches, split_text_batches
from policylake.operators.skew import salted_join
from policylake.sources.folders import delete_staged_tables, staged

_CONSENSUS_SAMPLE_SIZE = 15


def find_verified_cliques(
    docs: DataFrame, memberships: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return ``doc_id`` and ``clique`` for each document close to its bucket's consensus set.

    ``docs`` has each ``doc_id``, its ``text`` and the one bucket (``crowd``) it is checked against.
    ``memberships`` lists every bucket it can be sampled for. Buckets with the same consensus set
    form one clique, identified by its minimum ``doc_id``.
    """
    schema = "doc_id long, crowd long, shingles array<long>"
    doc_texts = docs.select("doc_id", "crowd", "text")
    shingle_sets = staged(
        map_batches(doc_texts, partial(_hash_texts, config.shingle_words), schema)
    )
    intersection_size = size(array_intersect("shingles", "core"))
    jaccard = intersection_size / (size("shingles") + size("core") - intersection_size)
    clique_members = staged(
        salted_join(
            shingle_sets,
            _compute_consensus_shingles(shingle_sets, memberships),
            ["crowd"],
        )
        .filter(jaccard > (1 + config.threshold) / 2)
        .select("doc_id", "digest")
        .distinct()
    )
    delete_staged_tables(shingle_sets)
    clique_ids = clique_members.groupBy("digest").agg(F.min("doc_id").alias("clique"))
    return salted_join(clique_members, clique_ids, ["digest"]).select(
        "doc_id", "clique"
    )


def _compute_consensus_shingles(
    shingle_sets: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return the shingles found in a majority of each bucket's sample, with their ``digest``."""
    sample_window = Window.partitionBy("crowd").orderBy(xxhash64("doc_id"))
    return (
        memberships.withColumn("place", row_number().over(sample_window))
        .filter(col("place") <= _CONSENSUS_SAMPLE_SIZE)
        .join(shingle_sets.select("crowd").distinct(), "crowd")
        .join(shingle_sets.drop("crowd"), "doc_id")
        .select("crowd", explode("shingles").alias("shingle"))
        .groupBy("crowd", "shingle")
        .count()
        .filter(2 * col("count") > _CONSENSUS_SAMPLE_SIZE)
        .groupBy("crowd")
        .agg(sort_array(collect_list("shingle")).alias("core"))
        .withColumn("digest", sha2(to_json("core"), 256))
    )


def _hash_texts(width: int, batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        shingle_sets = hash_shingle_sets(batch["text"], width)
        yield batch.drop_columns("text").append_column("shingles", shingle_sets)
