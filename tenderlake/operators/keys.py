"""Deduplication, updates by key and surrogate key generation."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

# New rows are hashed into this many buckets, each numbered independently.
_ID_BUCKETS = 65_536


def _deduplicate_by_key(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected_row = agg_func(struct(*value_columns), struct(*order_by)).alias("winner")
    return df.groupBy(*keys).agg(selected_row).select(*keys, "winner.*")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(min_by, df, keys, order_by)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the last row per key."""
    return _deduplicate_by_key(max_by, df, keys, order_by)


def apply_updates(df: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite each row's values with those of the `updates` row with the same key, if any."""
    update_columns = [
        name for name in updates.columns if name in df.columns and name not in keys
    ]
    # Aggregating tells Spark the keys are unique, so it can eliminate the join if it is unused.
    aggregates = [expr(f"first({name}) AS later_{name}") for name in update_columns]
    unique_updates = updates.groupBy(*keys).agg(count("*").alias("later"), *aggregates)
    select_exprs = [
        (
            f"if(later IS NULL, {name}, later_{name}) AS {name}"
            if name in update_columns
            else name
        )
        for name in df.columns
    ]
    return df.join(unique_updates, list(keys), "left").selectExpr(select_exprs)


def with_new_ids(
    df: DataFrame, id_column: str, existing_ids: DataFrame, unique_key: Sequence[str]
) -> DataFrame:
    """Assign each row an id greater than all ids in `existing_ids`.

    The ids are deterministic: they depend on the row keys, not on partitioning or task retries.
    Unlike hashes they cannot collide, and unlike a single sequence they need no global sort.
    They are not consecutive.
    """
    max_id = existing_ids.agg(greatest(F.max(id_column), lit(0))).scalar()
    row_index = row_number().over(Window.partitionBy("lane").orderBy(*unique_key)) - 1
    return (
        df.withColumn("lane", pmod(xxhash64(*unique_key), lit(_ID_BUCKETS)))
        .withColumn(id_column, row_index.cast("bigint") * _ID_BUCKETS + col("lane") + 1)
        .withColumn(id_column, col(id_column) + max_id)
        .drop("lane")
    )
