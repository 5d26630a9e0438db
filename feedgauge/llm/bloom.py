"""A blocked Bloom filter stored in a table, built and probed using only DataFrame functions."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.workspace import persist_result
from feedgauge.operators.partitioning import broadcast_if_small

# A block is one cache line of eight longs, and a key sets one bit in each of them.
LANES = 8
BLOCK_BITS = 64 * LANES

# Broadcast filters of up to 32 MB, enough for 16 million keys. A larger filter is shuffled.
MAX_BROADCAST_BLOCKS = 500_000


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter that stores each key in one block, so a lookup is one join on block index."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, bits_per_key: float = 16
    ) -> "BlockedBloomFilter":
        """Build a filter from a column. At 16 bits per key, the false positive rate is ~0.1%."""
        size = max(math.ceil(df.count() * bits_per_key / BLOCK_BITS), 1)
        one = F.lit(1).cast("long")
        lanes = [
            F.bit_or(F.call_function("shiftleft", one, _bit_index(key, lane))).alias(
                f"lane_{lane}"
            )
            for lane in range(LANES)
        ]
        return cls(
            persist_result(
                df.groupBy(_block_index(key, size).alias("block")).agg(*lanes)
            ),
            size,
        )

    def probe(self, df: DataFrame, key: str) -> DataFrame:
        """Add a `possible` column, which is false only if the key is null or definitely absent."""
        blocks_df = broadcast_if_small(self.blocks, self.size, MAX_BROADCAST_BLOCKS)
        joined_df = df.join(
            blocks_df, _block_index(key, self.size) == F.col("block"), "left"
        )
        bit_tests = (
            F.bit_get(f"lane_{lane}", _bit_index(key, lane)) == 1
            for lane in range(LANES)
        )
        has_key_and_block = F.col(key).isNotNull() & F.col("block").isNotNull()
        might_contain = reduce(lambda a, b: a & b, bit_tests, has_key_and_block)
        return joined_df.withColumn("possible", might_contain).drop(
            *self.blocks.columns
        )


def _block_index(key: str, size: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(size))


def _bit_index(key: str, lane: int) -> Column:
    return F.shiftright(F.xxhash64(key, F.lit(1)), 6 * lane).bitwiseAND(63).cast("int")
