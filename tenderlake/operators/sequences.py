"""Running aggregates over each key's ordered rows, with hot keys split across tasks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    asc_nulls_last,
    ceil,
    col,
    count,
    desc,
    floor,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tenderlake.operators.skew import find_hot_keys, key_hash, salted_join
from tenderlake.sources.folders import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results can be computed separately and then combined."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Define a running sum, which is 0 over an empty window."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def greatest(value: Column) -> RunningAggregate:
    """Define a running maximum that ignores nulls.

    For a struct whose leading fields are the sort columns, this gives the latest value.
    """
    return RunningAggregate(value, F.max, F.greatest)


def _preceding_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, RunningAggregate],
    census: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over the rows that precede each row within its key.

    Keys must not be null, and `order_by` must be unique within a key. A measure may reference
    earlier ones. Regular keys use a single window. Hot keys, detected in `census` (default: `df`),
    are range-partitioned, and each partition's result is combined with those preceding it.
    """

    def aggregate_in_single_window(result: DataFrame) -> DataFrame:
        for name, measure in measures.items():
            running = measure.aggregate(measure.value).over(
                _preceding_window(keys, order_by)
            )
            result = result.withColumn(name, running)
            result = result.withColumn(name, measure.combine(lit(None), col(name)))
        return result

    hot_keys = find_hot_keys(df if census is None else census, *keys)
    if not hot_keys:
        return aggregate_in_single_window(df)
    is_hot = key_hash(keys).isin(*hot_keys)
    hot_df = df.filter(is_hot).repartitionByRange(*keys, *order_by)
    # Range bounds are resampled on every execution, so materialize to keep partition ids stable.
    hot_df = materialize(hot_df.withColumn("range_no", spark_partition_id()))
    for name, measure in measures.items():
        hot_df = _aggregate_across_ranges(hot_df, keys, order_by, name, measure)
    return aggregate_in_single_window(df.filter(~is_hot)).unionByName(
        hot_df.drop("range_no")
    )


def _aggregate_across_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    measure: RunningAggregate,
) -> DataFrame:
    range_key = [*keys, "range_no"]
    preceding_agg = measure.aggregate(col("carry")).over(
        _preceding_window(keys, ["range_no"])
    )
    partial_aggs = df.groupBy(*range_key).agg(
        measure.aggregate(measure.value).alias("carry")
    )
    return (
        df.withColumn(
            name,
            measure.aggregate(measure.value).over(
                _preceding_window(range_key, order_by)
            ),
        )
        .join(partial_aggs.withColumn("carry", preceding_agg), range_key)
        .withColumn(name, measure.combine(col("carry"), col(name)))
        .drop("carry")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Number each key's rows from 1, like `row_number`."""
    counted = with_running_aggregates(
        df, keys, order_by, {output_col: total(lit(1))}, census
    )
    return counted.withColumn(output_col, (col(output_col) + 1).cast("int"))


def join_aggregates_as_of(
    df: DataFrame,
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    *,
    spread_by: Sequence[str],
    before: Mapping[str, Column] | None = None,
    onward: Mapping[str, Column] | None = None,
) -> DataFrame:
    """As-of join each row to aggregates of `daily` before its date, and from its date onward.

    `daily` has one row per key and date. The lookup dates are unioned with it and evaluated with
    running aggregates, which avoids a range join and bounds each window by the number of dates.
    A row with a null key or date gets nulls.
    """
    join_keys = [*keys, date_col]
    lookup_dates = (
        df.select(*join_keys).dropna().distinct().withColumn("asked", lit(True))
    )
    timeline = daily.dropna(subset=join_keys).unionByName(
        lookup_dates, allowMissingColumns=True
    )
    running_window = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    forward = running_window.orderBy(asc(date_col), asc_nulls_last("asked"))
    backward = running_window.orderBy(desc(date_col), asc_nulls_first("asked"))
    columns = [
        value.over(forward).alias(name) for name, value in (before or {}).items()
    ]
    columns += [
        value.over(backward).alias(name) for name, value in (onward or {}).items()
    ]
    aggregates = (
        timeline.select(*join_keys, "asked", *columns).filter("asked").drop("asked")
    )
    return salted_join(df, aggregates, join_keys, "left", spread_by=spread_by)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute `row_count` and exact quantiles per key, each at position fraction * (n - 1).

    A quantile is a struct of the adjacent values `low` and `high` and their linear interpolation
    `value`. Spark's `percentile` holds all values of a group in one task; this uses cumulative
    counts over the sorted values instead.
    """
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    group_sizes = df.groupBy(*keys).agg(count("*").alias("row_count"))
    ranked = with_running_aggregates(
        value_counts, keys, [value_col], {"below": total(col("copies"))}, census=df
    )
    ranked = salted_join(ranked, group_sizes, keys, spread_by=[value_col], census=df)

    def value_at(position: Column) -> Column:
        return F.max(when(col("below") <= position, col(value_col)))

    def quantile(fraction: float) -> Column:
        position = (col("row_count") - 1) * fraction
        low = value_at(floor(position))
        high = value_at(ceil(position))
        interpolated = low + (high - low) * (position - floor(position))
        return struct(low.alias("low"), high.alias("high"), interpolated.alias("value"))

    quantiles = [quantile(fraction).alias(name) for name, fraction in fractions.items()]
    return ranked.groupBy(*keys, "row_count").agg(*quantiles)
