"""A Bloom filter stored as a table of small shards, so it can be built and probed in parallel.

A value belongs to shard pmod(xxhash64(value), shard_count), in which it sets the bits
pmod(xxhash64(value, i), 32768) for i from 0 to 5.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bitmap_construct_agg,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

# Spark's fixed bitmap size. At 16 bits per value, the false positive rate is about 0.1%.
BITMAP_BITS = 32_768
_BITS_PER_VALUE = 16
_HASH_COUNT = 6


def _shard(value_col: str, shard_count: int) -> Column:
    return pmod(xxhash64(value_col), lit(shard_count))


def _bit_positions(value_col: str) -> list[Column]:
    return [
        pmod(xxhash64(value_col, lit(i)), lit(BITMAP_BITS)) for i in range(_HASH_COUNT)
    ]


def has_bit(position: Column) -> Column:
    """Return whether the bit at `position` is set in the row's `bitmap`."""
    byte = substring("bitmap", shiftright(position, 3).cast("int") + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), position.bitwiseAND(7)) == 1


def build_filter(
    df: DataFrame, value_col: str, max_bytes: int | None = None
) -> DataFrame:
    """Build a Bloom filter as rows of shard, shard_count and bitmap, using two bytes per value.

    Capping the size with `max_bytes` increases false positives but never causes false negatives.
    """
    approx_count = df.agg(approx_count_distinct(value_col)).first()[0]
    shard_count = approx_count * _BITS_PER_VALUE // BITMAP_BITS + 1
    if max_bytes is not None:
        shard_count = max(min(shard_count, 8 * max_bytes // BITMAP_BITS), 1)
    return (
        df.select(value_col)
        .distinct()
        .withColumn("shard", _shard(value_col, shard_count))
        # Repartition first to shuffle the values rather than the much larger partial bitmaps.
        .repartition("shard")
        .select("shard", explode(array(*_bit_positions(value_col))).alias("position"))
        .groupBy("shard")
        .agg(bitmap_construct_agg("position").alias("bitmap"))
        .withColumn("shard_count", lit(shard_count))
    )


def probe_filter(
    df: DataFrame, value_col: str, shards: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean `output_col` to rows of distinct values. False means definitely absent."""
    shard_count = shards.agg(F.max("shard_count")).first()[0] or 1
    all_bits_set = reduce(operator.and_, map(has_bit, _bit_positions(value_col)))
    return (
        df.withColumn("shard", _shard(value_col, shard_count))
        .join(shards, "shard", "left")
        .select(*df.columns, all_bits_set.eqNullSafe(True).alias(output_col))
    )
