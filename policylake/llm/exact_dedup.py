"""Exact deduplication by content-defined chunking, using only DataFrame expressions.

Texts are split at content-defined boundaries. Each distinct chunk gets a collision-free id, and each
text is represented by its manifest (``recipe``): the ordered list of its chunk ids. Two texts are
identical if and only if their manifests are, so results never rely on hash equality. Chunks are
shuffled once for verification. Later steps shuffle only manifests, which are about 1% of the size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    element_at,
    flatten,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from policylake.functions.binding import let
from policylake.llm.corpus import (
    filter_by_verdicts,
    coalesce_to_empty,
    read_table,
    texts,
)
from policylake.operators.skew import lookup_join, salted_join
from policylake.sources.folders import staged

_SENTENCE = r"[^.\n]{1,256}+[.\n]?|[.\n]"
_MEAN_CHUNK_SENTENCES = 24
_MAX_CHUNK_SENTENCES = 96
# A chunk has at most 96 * 257 characters, so this limit keeps the broadcast below 100 MB.
_MAX_BROADCAST_CHUNKS = 1_000


def split_content_defined_chunks(text: Column) -> Column:
    """Split text into an array of chunks, using sentence hashes to choose the boundaries.

    An edit therefore affects only the surrounding chunk. Empty text produces no chunks.
    """

    def chunk_sentences(sentences: Column) -> Column:
        def is_boundary(position: Column) -> Column:
            hash_bucket = (
                xxhash64(element_at(sentences, position)) % _MEAN_CHUNK_SENTENCES
            )
            return (hash_bucket == 0) | (position == size(sentences))

        def split_range(start: Column, end: Column) -> Column:
            def build_chunk(offset: Column) -> Column:
                length = least(end - offset, lit(_MAX_CHUNK_SENTENCES))
                return concat_ws("", F.slice(sentences, offset + 1, length))

            return transform(
                sequence(start, end - 1, lit(_MAX_CHUNK_SENTENCES)), build_chunk
            )

        def split_at_boundaries(ends: Column) -> Column:
            starts = F.slice(array_prepend(ends, 0), 1, size(ends))
            return flatten(zip_with(starts, ends, split_range))

        return let(
            F.filter(sequence(lit(1), size(sentences)), is_boundary),
            split_at_boundaries,
        )

    sentences = regexp_extract_all(text, lit(_SENTENCE), 0)
    return when(text != "", let(sentences, chunk_sentences)).otherwise(array())


def build_chunk_manifests(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return each document's ``doc_id``, ``text_sha256``, manifest (``recipe``) and ``n_rows``.

    ``n_rows`` counts the input rows for that document. A chunk id is a fingerprint plus a variant
    number. Chunks that share a fingerprint are compared byte for byte and collisions get distinct
    variants, so ``fingerprint_bits`` affects performance but never correctness.
    """
    chunks = (
        texts(docs)
        .withColumn("text_sha256", sha2("text", 256))
        .select(
            "doc_id",
            "text_sha256",
            posexplode_outer(split_content_defined_chunks(col("text"))).alias(
                "place", "chunk"
            ),
        )
        .withColumn("fingerprint", shiftright(xxhash64("chunk"), 64 - fingerprint_bits))
    )
    collision_variants = staged(
        chunks.groupBy("fingerprint")
        .agg(collect_set("chunk").alias("chunks"))
        .filter("size(chunks) > 1")
        .select(
            "fingerprint", posexplode(sort_array("chunks")).alias("variant", "chunk")
        )
        .filter("variant > 0")
    )
    verified_chunks = lookup_join(
        chunks,
        collision_variants,
        ["fingerprint", "chunk"],
        "left",
        _MAX_BROADCAST_CHUNKS,
    )
    chunk_id = struct("fingerprint", coalesce("variant", lit(0)).alias("variant"))
    manifest_entry = when(
        col("place").isNotNull(), struct("place", chunk_id.alias("identifier"))
    )
    return verified_chunks.groupBy("doc_id", "text_sha256").agg(
        sort_array(collect_set(manifest_entry))["identifier"].alias("recipe"),
        count_if(coalesce("place", lit(0)) == 0).alias("n_rows"),
    )


def exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Group documents with identical text and mark the largest ``doc_id`` in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``n_rows``. Texts
    of any length are compared without normalisation; null and empty texts form one group. Duplicate
    rows are reported once, but each counts towards ``group_size`` and ``n_rows``. Different texts
    with the same id are evaluated separately. Empty input produces empty output. Rows with a null
    id and extra columns are ignored.
    """
    manifests = staged(build_chunk_manifests(docs, fingerprint_bits))
    groups = manifests.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size")
    )
    return salted_join(manifests, groups, ["recipe"]).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "text_sha256",
        "n_rows",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text, preserving all columns."""
    verdicts = exact_duplicates(docs).withColumn("text_key", xxhash64("text_sha256"))
    return filter_by_verdicts(
        docs, verdicts, xxhash64(sha2(coalesce_to_empty("text"), 256))
    )


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document in the ``documents`` table to the copy kept by exact deduplication."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).drop("n_rows")
