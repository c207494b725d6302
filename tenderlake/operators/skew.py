"""Skew-resistant joins for data where one key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
The lookups here are aggregated on the join key, so AQE skips them and hot keys are salted instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tenderlake.operators.bloom import BITMAP_BITS, has_bit
from tenderlake.sources.folders import get_decoded_size

HOT_KEY_SETTING = "spark.tenderlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

# Any key ranked beyond this limit holds under 0.1% of the rows and is not salted.
MAX_HOT_KEYS = 1_000

BROADCAST_SETTING = "spark.tenderlake.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Ids are mapped to bits modulo this size, so an id filter never exceeds 128 MB.
_ID_FILTER_BITS = 2**30

_SAMPLES_AT_THRESHOLD = 100
_SALTS_AT_THRESHOLD = 8


def key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys)


def find_hot_keys(rows: DataFrame, *keys: str) -> dict[int, int]:
    """Map the `key_hash` of each hot key to its number of salt buckets.

    Counts are estimated from a sample. They affect only partitioning, never the result.
    """
    conf = rows.sparkSession.conf
    threshold = int(conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    max_salts = 4 * int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLES_AT_THRESHOLD / threshold)
    top_keys = (
        rows.sample(fraction, seed=0)
        .groupBy(key_hash(keys))
        .agg((F.count("*") / (fraction * threshold)).alias("heat"))
        .filter(col("heat") >= 1)
        .orderBy(desc("heat"))
        .take(MAX_HOT_KEYS)
    )
    return {
        key: min(math.ceil(ratio * _SALTS_AT_THRESHOLD), max_salts)
        for key, ratio in top_keys
    }


def _with_salt(
    rows: DataFrame,
    other_side: DataFrame,
    keys: Sequence[str],
    hot_keys: dict[int, int],
    spread_by: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows of hot keys and replicate the other side's matching rows once per salt."""
    salt_counts = expr(
        "map(" + ", ".join(f"{key}L, {count}" for key, count in hot_keys.items()) + ")"
    )
    num_salts = when(
        key_hash(keys).isin(*hot_keys), salt_counts[key_hash(keys)]
    ).otherwise(1)
    salted = rows.withColumn(
        salt_col, pmod(xxhash64(*spread_by), num_salts).cast("int")
    )
    return salted, other_side.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to an unskewed `lookup` (inner, left, semi or anti).

    Rows of a hot key are salted by their `spread_by` columns, and only that key's lookup rows are
    replicated. If given, `census` is used to detect hot keys; it should have a similar key
    distribution to `rows` and be cheaper to compute. Detection is skipped for small tables.
    """
    census = rows if census is None else census
    if is_small_table(census) or not (hot_keys := find_hot_keys(census, *keys)):
        return rows.join(lookup, list(keys), how)
    salted, replicated = _with_salt(rows, lookup, keys, hot_keys, spread_by, "salt")
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames of distinct rows, salting hot keys on either or both sides."""
    hot_left = find_hot_keys(left, *keys)
    hot_right = find_hot_keys(right, *keys)
    salt_cols = []
    right_cols = right.columns
    if hot_left:
        salt_cols.append("left_salt")
        left, right = _with_salt(
            left, right, keys, hot_left, left.columns, salt_cols[-1]
        )
    if hot_right:
        salt_cols.append("right_salt")
        right, left = _with_salt(
            right, left, keys, hot_right, right_cols, salt_cols[-1]
        )
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the uncompressed data is small enough to broadcast.

    No job is run for a materialized table, or for files whose compressed size exceeds the limit.
    """
    limit = int(
        rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    plan = rows._jdf.queryExecution().analyzed()
    if plan.nodeName() == "LogicalRelation" and plan.relation().sizeInBytes() > limit:
        return False
    return limit > 0 and get_decoded_size(rows) <= limit


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the broadcast size limit."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Use a broadcast join if the lookup is small enough, otherwise fall back to `salted_join`."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, spread_by=spread_by)


def is_small_table(df: DataFrame) -> bool:
    """Check whether the planner's size estimate is within the auto-broadcast threshold.

    The estimate is based on file sizes, so no data is read.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimate)) <= threshold


def prefilter_by_keys(history: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Filter a large history to a batch's keys at scan time, before an aggregation or exact join.

    A small history is returned unfiltered. If the batch keys are too large to broadcast, a single
    bigint key is filtered with `prefilter_by_ids`, and other keys are not filtered at all.
    """
    batch_keys = batch.select(*keys)
    if is_small_table(history):
        return history
    if fits_broadcast(batch_keys):
        return history.join(broadcast(batch_keys), list(keys), "left_semi").select(
            history.columns
        )
    is_id = batch_keys.dtypes == history.select(*keys).dtypes == [(keys[0], "bigint")]
    return prefilter_by_ids(history, batch_keys, *keys) if is_id else history


def bitmap_position(id_col: str) -> Column:
    """Return an id's bit position in `prefilter_by_ids`, which cannot tell colliding ids apart."""
    return pmod(id_col, lit(_ID_FILTER_BITS))


def _build_id_filter(ids: DataFrame, id_col: str) -> tuple[DataFrame, Column]:
    """Build broadcast bitmaps of `ids` and the join condition that tests for membership."""
    position = bitmap_position(id_col)
    bitmap_no = floor(position / BITMAP_BITS)
    bit = position % BITMAP_BITS
    bitmaps = (
        ids.select(bitmap_no.alias("bitmap_no"), bit.alias("bit"))
        .dropna()
        .distinct()
        # Shuffle the ids rather than the much larger partial bitmaps.
        .repartition("bitmap_no")
        .groupBy("bitmap_no")
        .agg(bitmap_construct_agg("bit").alias("bitmap"))
    )
    return broadcast(bitmaps), (bitmap_no == col("bitmap_no")) & has_bit(bit)


def prefilter_by_ids(payloads: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Drop pages or payloads whose id is not in `ids` before they are shuffled.

    The filter is a broadcast bitmap of bounded size. It is exact while ids span under a billion;
    beyond that it allows false positives, so an exact join must follow.
    """
    return payloads.join(*_build_id_filter(ids, id_col), "left_semi")


def nullify_unmatched(
    payloads: DataFrame, ids: DataFrame, id_col: str, col_name: str
) -> DataFrame:
    """Keep all rows, setting `col_name` to null in those that `prefilter_by_ids` would drop."""
    value = when(col("bitmap_no").isNotNull(), col(col_name))
    joined = payloads.join(*_build_id_filter(ids, id_col), "left")
    return joined.withColumn(col_name, value).select(payloads.columns)


def join_payloads_by_id(payloads: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Inner join pages or payloads by id without sorting or broadcasting them.

    If `ids` can be broadcast, no payloads are shuffled. Otherwise matching ones are shuffled once.
    """
    if fits_broadcast(ids):
        return payloads.join(broadcast(ids), id_col)
    return prefilter_by_ids(payloads, ids, id_col).join(
        ids.hint("shuffle_hash"), id_col
    )
