"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

A document is split only if it exceeds the sequence length. Full-length segments become their own
sequences, and the remainders are packed into evenly loaded bins, a few thousand documents at a
time. Each task packs its own partition, so no shuffle is needed.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    collect_list,
    concat,
    crc32,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from policylake.llm.corpus import read_table
from policylake.llm.tasks import (
    Batches,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    split_text_batches,
    select_valid_utf8_texts,
)
from policylake.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    text_encoder,
    load_tokenizer_definition,
)
from policylake.llm.words import split_bytes

_SEGMENT_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long,"
    " sequence_id long, offset long"
)
_WORD_CACHE_BYTES = 24 << 20
_POOL_TOKENS = 3_000_000
_POOL_SEGMENTS = 50_000


def partition_by_differencing(sizes: Sequence[int], num_bins: int) -> np.ndarray:
    """Return a bin index for each size, such that bin loads are approximately balanced.

    Each size starts as its own partial partition. The two partitions with the largest spread
    between maximum and minimum load are merged, pairing heavy bins with light ones, until one
    remains. Empty bins are not stored, so the cost of a merge scales with the smaller partition.
    """
    partitions = [(-size, i, size, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(partitions)
    merges = []
    while len(partitions) > 1:
        _, rank, max_load, loads = heapq.heappop(partitions)
        _, _, other_max_load, other_loads = heapq.heappop(partitions)
        if len(loads) < len(other_loads):
            loads, other_loads = other_loads, loads
        max_load = max(max_load, other_max_load)
        other_loads.sort()
        # The heaviest incoming bins fill empty slots. The rest merge with the lightest, in reverse.
        num_merges = max(len(loads) + len(other_loads) - num_bins, 0)
        for i in reversed(range(num_merges)):
            (load, bin_id), (other_load, other_bin_id) = (
                heapq.heappop(loads),
                other_loads[i],
            )
            other_loads[i] = load + other_load, bin_id
            max_load = max(max_load, load + other_load)
            merges.append((other_bin_id, bin_id))
        for entry in other_loads:
            heapq.heappush(loads, entry)
        min_load = loads[0][0] if len(loads) == num_bins else 0
        heapq.heappush(partitions, (min_load - max_load, rank, max_load, loads))

    bin_ids = list(range(len(sizes)))
    for other_bin_id, bin_id in reversed(merges):
        bin_ids[other_bin_id] = bin_ids[bin_id]
    return np.unique(np.array(bin_ids, np.int64), return_inverse=True)[1]


def pack_into_bins(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return a bin index for each size, adding bins until none exceeds ``capacity``."""
    num_bins = max(
        math.ceil(sizes.sum() / capacity), np.count_nonzero(2 * sizes > capacity)
    )
    while True:
        bin_ids = partition_by_differencing(sizes.tolist(), num_bins)
        overflow = np.maximum(np.bincount(bin_ids, sizes) - capacity, 0).sum()
        if not overflow:
            return bin_ids
        num_bins += math.ceil(max(overflow / capacity, num_bins / 400))


def pack_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack it into sequences of ``capacity`` tokens.

    Returns one row per segment: ``doc_id``, its ``start`` and ``length`` in the document, its
    ``ids`` as u32, ``doc_tokens``, its ``sequence_id`` and its ``offset`` in that sequence.
    Sequence ids are unique but not consecutive. A null or empty text encodes to just the end id.
    Duplicate rows are each packed, since data mixes repeat rows on purpose. Ties in length are
    broken by row order, and empty input returns no rows. A long text spans as many sequences as it
    needs. Rows with a null id and extra columns are ignored.
    """
    pack = partial(
        _pack_batches, load_tokenizer_definition(tokenizer_path), end_id, capacity
    )
    return map_batches(select_valid_utf8_texts(docs), pack, _SEGMENT_SCHEMA)


def build_sequences(
    segments: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return each ``sequence_id`` with its segment ``offsets``, ``length`` and padded ``ids``.

    A sequence whose length is a power of two can be batched as is, so it is not padded.
    """
    sorted_segments = sort_array(collect_list(struct("offset", "ids")))
    length = F.sum("length")
    padded_bytes = (
        when(bit_count(length) == 1, length).otherwise(capacity)
        * TOKEN_ID_DTYPE.itemsize
    )
    ids = aggregate(
        sorted_segments["ids"], lit(b""), lambda acc, segment: concat(acc, segment)
    )
    return segments.groupBy("sequence_id").agg(
        sorted_segments["offset"].alias("offsets"),
        length.alias("length"),
        rpad(
            ids,
            padded_bytes.cast("int"),
            lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
        ).alias("ids"),
    )


def _split_into_segments(
    doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    token_counts = np.diff(offsets)
    segment_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(token_counts)), segment_counts)
    starts = concat_ranges(np.zeros_like(segment_counts), segment_counts) * capacity
    boundaries = np.append(offsets[doc_indices] + starts, len(ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids[doc_indices],
            "start": starts,
            "length": np.diff(boundaries),
            "ids": split_bytes(ids, boundaries * ids.itemsize).cast(pa.binary()),
            "doc_tokens": token_counts[doc_indices],
        }
    )


def _pool_segments(batches: Batches) -> Iterator[pa.Table]:
    """Buffer segments into pools large enough to pack well but small enough to fit in memory."""
    pool, num_segments, num_tokens = [], 0, 0
    for batch in batches:
        pool.append(batch)
        num_segments = num_segments + len(batch)
        num_tokens = num_tokens + batch["length"].to_numpy().sum()
        if num_segments >= _POOL_SEGMENTS or num_tokens >= _POOL_TOKENS:
            yield pa.Table.from_batches(pool)
            pool, num_segments, num_tokens = [], 0, 0
    if pool:
        yield pa.Table.from_batches(pool)


def _pack_batches(
    definition: str, end_id: int, capacity: int, batches: Batches
) -> Batches:
    def encode_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = text_encoder(definition, _WORD_CACHE_BYTES).encode(
            batch["text"], end_id
        )
        return _split_into_segments(batch["doc_id"].to_numpy(), ids, offsets, capacity)

    next_sequence_id = TaskContext.get().partitionId() << 32
    for pool in _pool_segments(map(encode_segments, split_text_batches(batches))):
        lengths = pool["length"].to_numpy()
        is_full = lengths == capacity
        bin_ids = np.cumsum(is_full) - 1
        bin_ids[~is_full] = pack_into_bins(
            lengths[~is_full], capacity
        ) + np.count_nonzero(is_full)

        order = np.argsort(bin_ids, kind="stable")
        pool_offsets = sizes_to_offsets(lengths[order])[:-1]
        offsets = np.empty_like(lengths)
        offsets[order] = (
            pool_offsets - pool_offsets[np.searchsorted(bin_ids[order], bin_ids[order])]
        )
        packed = pool.append_column("sequence_id", [next_sequence_id + bin_ids])
        yield from packed.append_column("offset", [offsets]).to_batches()
        next_sequence_id += bin_ids.max() + 1


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack into 2,048-token sequences and add a checksum of each segment's ids."""
    return pack_documents(docs, end_id=1).withColumn("ids_crc32", crc32("ids"))


def compute_segment_checksums(docs: DataFrame) -> DataFrame:
    """Pack into 2,048-token sequences and replace each segment's ids with their checksum."""
    segments = pack_documents(docs, end_id=1)
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the training sequences."""
    return compute_segment_checksums(read_table(spark, data_dir, "documents"))
