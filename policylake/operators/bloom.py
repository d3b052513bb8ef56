"""A distributed Bloom filter, stored as a table so that it need not fit on one machine.

Each key sets two bits in each of the four 64-bit words of one block (Putze et al., 2007). At 16
keys per block, this uses 2.5 bytes per key and has a false positive rate of about 1 in 700.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, pmod, xxhash64

from policylake.operators.skew import salted_join

KEYS_PER_BLOCK = 16
KEYS_PER_FALSE_POSITIVE = 700
_WORDS = range(4)
FILTER_SCHEMA = "block bigint, blocks bigint, " + ", ".join(
    f"word_{i} bigint" for i in _WORDS
)


def get_block_count(num_keys: int) -> int:
    return num_keys // KEYS_PER_BLOCK + 1


def block_index(key: Sequence[str], num_blocks: int) -> Column:
    return pmod(xxhash64(*key), num_blocks)


def block_might_contain(key: Sequence[str]) -> Column:
    """Check whether all of the key's bits are set. The row must already be joined to its block."""
    return expr(
        " AND ".join(f"(({_bits(key, word)}) & ~word_{word}) = 0" for word in _WORDS)
    )


def _bits(key: Sequence[str], word: int) -> str:
    """Return SQL for the key's two bits in one word, each indexed by six bits of a second hash."""
    second_hash = f"xxhash64({', '.join(key)}, 'bits')"
    return " | ".join(
        f"shiftleft(1L, int(shiftright({second_hash}, {12 * word + offset}) & 63))"
        for offset in (0, 6)
    )


def build_filter(
    df: DataFrame, key: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Build a Bloom filter from the keys in ``df``, with one row per non-empty block."""
    num_blocks = get_block_count(df.count() if row_count is None else row_count)
    return df.groupBy(block_index(key, num_blocks).alias("block")).agg(
        lit(num_blocks).cast("bigint").alias("blocks"),
        *(expr(f"bit_or({_bits(key, word)}) AS word_{word}") for word in _WORDS),
    )


def screen(
    df: DataFrame, key: Sequence[str], bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is false only for keys that are definitely not in the filter."""
    first_block = bloom_filter.select("blocks").first()
    indexed_df = df.withColumn(
        "block", block_index(key, first_block["blocks"] if first_block else 1)
    )
    might_contain = coalesce(block_might_contain(key), lit(False)).alias(flag_col)
    return salted_join(indexed_df, bloom_filter, ["block"], "left").select(
        *df.columns, might_contain
    )
