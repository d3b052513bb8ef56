"""Key overlap detection between a batch and a much larger history table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from policylake.operators import bloom

# Broadcasting this many Bloom filter blocks takes at most about 200 MB.
MAX_BROADCAST_ROWS = 2_000_000
# Limit broadcasts of individual key hashes to a few MB, since many appends can run concurrently.
MAX_BROADCAST_KEYS = 50_000


def find_candidate_keys(
    batch: DataFrame, batch_size: int, history: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``history`` keys that may be in ``batch``, for use in an exact anti-join.

    The result can contain false positives but no false negatives. To avoid shuffling the full
    history for every batch, it is prefiltered with a broadcast summary of the batch: key hashes for
    a small batch, or a Bloom filter for a larger one. If the batch is too large for either, all
    history keys are returned.
    """
    history_keys = history.select(*key)
    if batch_size <= min(MAX_BROADCAST_KEYS, MAX_BROADCAST_ROWS):
        batch_hashes = broadcast(batch.select(xxhash64(*key).alias("key_hash")))
        return history_keys.join(
            batch_hashes, xxhash64(*key) == col("key_hash"), "left_semi"
        )
    if bloom.get_block_count(batch_size) <= MAX_BROADCAST_ROWS:
        bloom_filter = broadcast(bloom.build_filter(batch, key, batch_size))
        indexed_keys = history_keys.withColumn(
            "block", bloom.block_index(key, bloom.get_block_count(batch_size))
        )
        return (
            indexed_keys.join(bloom_filter, "block")
            .filter(bloom.block_might_contain(key))
            .select(*key)
        )
    return history_keys
