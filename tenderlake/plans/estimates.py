"""Approximate summaries that trade some accuracy for a single cheap pass or compact output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    percentile_approx,
    trunc,
    when,
    year,
)

from tenderlake.functions.aggregates import rollup_label
from tenderlake.functions.classifier import product_class
from tenderlake.functions.dates import month_label, quarter_label
from tenderlake.functions.fields import first_number
from tenderlake.functions.text import distinct_words, has_words, name_key, or_unknown
from tenderlake.operators.bloom import build_filter, probe_filter
from tenderlake.operators.skew import broadcast_or_salted_join
from tenderlake.sources.folders import materialize
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import NUMBER_FILTER, RAW_TENDERS, TENDERS

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000
_PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct customers per month and law, with totals, by merging HLL sketches."""
    lake = Lake(spark, input_dir)
    month = or_unknown(month_label("placement_date")).alias("placement_month")
    law = or_unknown(lake.dimensions.law(col("law_id"))).alias("law")
    sketch = hll_sketch_agg(name_key("customer_name"), _SKETCH_BITS)
    return (
        lake.read(TENDERS)
        .filter(has_words(col("customer_name")))
        .groupBy(month, law)
        .agg(count("*").alias("tenders"), sketch.alias("sketch"))
        .cube("placement_month", "law")
        .agg(
            F.sum("tenders").alias("tender_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customer_estimate"),
        )
        .withColumns({name: rollup_label(name) for name in ("placement_month", "law")})
    )


def approx_price_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate price quantiles per product class and year. Each quantile is an observed price."""
    group_keys = ["product_class", "placement_year"]
    priced_tenders = (
        Lake(spark, input_dir)
        .read(TENDERS)
        .filter((col("price") > 0) & col("placement_date").isNotNull())
        .withColumn("product_class", or_unknown(product_class("okpd2_codes")))
        .withColumn("placement_year", year("placement_date"))
    )
    price_as_double = col("price").cast("double")
    approx_quantiles = percentile_approx(
        price_as_double, list(_PRICE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates = materialize(
        priced_tenders.groupBy(group_keys).agg(approx_quantiles.alias("estimates"))
    )
    # Doubles lose kopeck precision on very large prices, so a second pass recovers the exact values.
    quantiles = [
        F.min(when(price_as_double == col("estimates")[index], col("price"))).alias(
            name
        )
        for index, name in enumerate(_PRICE_QUANTILES)
    ]
    return (
        broadcast_or_salted_join(
            priced_tenders, estimates, group_keys, spread_by=["tender_id"]
        )
        .groupBy(group_keys)
        .agg(
            count("*").alias("tender_count"),
            F.min("price").alias("min_price"),
            *quantiles,
            F.max("price").alias("max_price"),
        )
    )


def approx_frequent_words(
    spark: SparkSession, input_dir: str, *, min_percent: int = 2, min_length: int = 4
) -> DataFrame:
    """List the words that appear in at least `min_percent` of a quarter's tender names.

    Map-side aggregation already limits each task's shuffle output to the vocabulary size, so no
    sketch is needed and the counts are exact.
    """
    tenders = (
        Lake(spark, input_dir)
        .read(TENDERS)
        .filter(col("placement_date").isNotNull())
        .withColumn("quarter", trunc("placement_date", "quarter"))
    )
    quarter_totals = materialize(
        tenders.groupBy("quarter").agg(count("*").alias("quarter_tenders"))
    )
    word_counts = (
        tenders.select("quarter", explode(distinct_words("tender_name")).alias("word"))
        .filter(length("word") >= min_length)
        .groupBy("quarter", "word")
        .agg(count("*").alias("count_estimate"))
    )
    return (
        broadcast_or_salted_join(
            word_counts, quarter_totals, ["quarter"], spread_by=["word"]
        )
        .filter(col("count_estimate") * 100 >= col("quarter_tenders") * min_percent)
        .select(
            quarter_label("quarter").alias("placement_quarter"),
            "word",
            "quarter_tenders",
            "count_estimate",
        )
    )


def known_number_prefilter(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of stored reg_numbers for the crawlers, and check the feed against it.

    If `maybe_stored` is false, the number is definitely new and needs no catalog lookup.
    """
    lake = Lake(spark, input_dir, output_dir)
    filter_shards = lake.replace(
        NUMBER_FILTER, build_filter(lake.read(TENDERS), "reg_number")
    )
    feed_numbers = (
        lake.read(RAW_TENDERS)
        .select(first_number("reg_number").alias("reg_number"), "record_id")
        .dropna()
        .groupBy("reg_number")
        .agg(count_distinct("record_id").alias("record_count"))
    )
    return probe_filter(feed_numbers, "reg_number", filter_shards, "maybe_stored")
