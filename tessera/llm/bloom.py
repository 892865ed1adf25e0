"""Blocked Bloom filters as tables: a hash picks one 64-bit block, and four bits in it.

However many keys go in, a filter has at most ``MOST_BLOCKS`` rows and is safe
to broadcast. With more keys it lets more strangers through, never fewer members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BLOCKS = 1 << 20
KEYS_PER_BLOCK = 4


def _block_and_bits(key: Column, blocks: int) -> tuple[Column, Column]:
    value = F.xxhash64(key)
    bits = F.lit(0).cast("long")
    for shift in (40, 46, 52, 58):
        place = F.shiftrightunsigned(value, shift).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.pmod(value.bitwiseAND((1 << 40) - 1), F.lit(blocks)).cast("int"), bits


def with_maybe(df: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """Add ``_maybe``: false only where ``key`` is surely not in the one column of ``members``."""
    member = members.columns[0]
    blocks = min(members.count() // KEYS_PER_BLOCK + 1, MOST_BLOCKS)
    block, bits = _block_and_bits(F.col(member), blocks)
    table = members.select(block.alias("_block"), bits.alias("_bits")).groupBy("_block").agg(F.bit_or("_bits").alias("_set"))
    block, bits = _block_and_bits(F.col(key), blocks)
    found = df.withColumn("_block", block).join(F.broadcast(table), "_block", "left")
    return found.withColumn("_maybe", F.coalesce(F.col("_set").bitwiseAND(bits) == bits, F.lit(False))).drop("_block", "_set")
