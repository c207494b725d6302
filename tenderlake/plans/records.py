"""Cleaning jobs and data quality reports for the feed of scraped records.

Every job deduplicates records that were delivered more than once.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from tenderlake.functions import fields
from tenderlake.functions.dates import utc_date
from tenderlake.functions.text import null_if_empty
from tenderlake.operators import cleaning
from tenderlake.operators.catalog import get_feed_numbers, get_stored_numbers
from tenderlake.operators.cleaning import RECORD_ORDER, CleaningStep
from tenderlake.operators.sequences import greatest, with_running_aggregates
from tenderlake.sources.folders import materialize
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import (
    ACCEPTED_RECORDS,
    RAW_TENDERS,
    REJECTED_RECORDS,
    TENDER_FIELDS,
    TENDERS,
)
from tenderlake.vocabulary import DEFAULT_AS_OF


def _select_distinct_records(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select record_id and `columns`, deduplicating last so that the shuffled rows are narrow."""
    return df.select("record_id", *columns).distinct()


def clean_card_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each record's registration number, price and dates, and normalize its stage name."""
    typed = cleaning.type_card_fields(Lake(spark, input_dir).read_parallel(RAW_TENDERS))
    return _select_distinct_records(
        typed, "reg_number", "price", "placement_date", "end_date", "stage"
    )


def resolve_law_and_method(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each record's law and method fields and resolve them to their ids."""
    lake = Lake(spark, input_dir)
    resolved = cleaning.resolve_method(lake.read_parallel(RAW_TENDERS), lake.dimensions)
    law_id = lake.dimensions.law_id(col("law")).alias("law_id")
    return _select_distinct_records(
        resolved, "law", law_id, "method_name", "method_extended", "method_id"
    )


def derive_deadlines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse free-text deadlines into durations in days, using both the current and legacy rules."""
    input_cols = col("deadline"), col("date_summing_up")
    return _select_distinct_records(
        Lake(spark, input_dir).read_parallel(RAW_TENDERS),
        fields.deadline_days(*input_cols).alias("deadline_days"),
        fields.legacy_deadline_days(*input_cols).alias("legacy_days"),
    )


def derive_contract_security(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute contract security as a percentage of price, using the current and legacy rules."""
    records = Lake(spark, input_dir).read_parallel(RAW_TENDERS)
    input_cols = col("contract_enforcement"), col("price")
    return _select_distinct_records(
        records.withColumn("price", fields.parse_price("price")),
        fields.security_pct(*input_cols).alias("security_pct"),
        fields.legacy_security_pct(*input_cols).alias("legacy_pct"),
    )


def quarantine_bad_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the feed into accepted_records and rejected_records, and return the rejects.

    Records are written unmodified. Each reject is tagged with the first validation rule it fails.
    """
    lake = Lake(spark, input_dir, output_dir)
    records = lake.read_parallel(RAW_TENDERS).distinct()
    validated = cleaning.validate_records(records, lake.dimensions).select(
        "raw.*", "reject_reason"
    )
    validated = materialize(validated)
    lake.replace(ACCEPTED_RECORDS, validated.filter(col("reject_reason").isNull()))
    rejected = validated.filter(col("reject_reason").isNotNull())
    # Do not overwrite: the batch loads and the daily stream also append rejects to this table.
    lake.insert_missing(REJECTED_RECORDS, rejected)
    return rejected.select(
        "record_id", col("reg_number").alias("raw_number"), "reject_reason"
    )


def normalize_records(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    extra_steps: Iterable[CleaningStep] = (),
    legacy: bool = False,
) -> DataFrame:
    """Run the full cleaning pipeline and return the accepted records in the catalogue schema.

    See `operators.cleaning.clean_records` for how to add custom steps.
    """
    lake = Lake(spark, input_dir)
    records = lake.read_parallel(RAW_TENDERS)
    cleaned = cleaning.clean_records(
        records, lake.dimensions, as_of, extra_steps, legacy
    )
    # Deduplicate first so predicate pushdown does not repeat the whole pipeline inside the filter.
    accepted = cleaned.dropDuplicates(["record_id"]).filter(
        col("reject_reason").isNull()
    )
    return accepted.select("record_id", *TENDER_FIELDS)


def unmapped_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the feed's laws, stages and methods that need to be added to the dimension tables."""
    lake = Lake(spark, input_dir)
    dimensions = lake.dimensions
    law, stage = col("law"), col("stage")
    method = coalesce(null_if_empty("method_name"), "method_extended")
    unmapped = {
        "law": when(dimensions.law_id(law).isNull(), law),
        "method": when(col("method_id").isNull(), method),
        "stage": when(dimensions.stage_id(stage).isNull(), coalesce(stage, lit(""))),
    }
    labels = create_map(
        *[column for kind, label in unmapped.items() for column in (lit(kind), label)]
    )
    return (
        cleaning.resolve_method(lake.read_parallel(RAW_TENDERS), dimensions)
        .withColumn("stage", fields.canonical_stage("stage"))
        .select(
            "record_id",
            "reg_number",
            "fetched_at",
            explode(labels).alias("label_kind", "label_text"),
        )
        .filter(col("label_text").isNotNull())
        .distinct()
        .groupBy("label_kind", "label_text")
        .agg(
            count("*").alias("record_count"),
            count_distinct(fields.first_number("reg_number")).alias("tender_count"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )


def _count_by_number_and_day(validated: DataFrame) -> DataFrame:
    """Count distinct records and delivered rows per accepted number or reject reason, per day."""
    reg_number = when(col("reject_reason").isNull(), col("reg_number")).alias(
        "reg_number"
    )
    return (
        validated.groupBy(*RECORD_ORDER, "reject_reason", reg_number)
        .agg(count("*").alias("copies"))
        .groupBy(
            "reg_number", "reject_reason", utc_date("fetched_at").alias("fetch_date")
        )
        .agg(
            count("*").alias("records"),
            F.sum("copies").alias("rows"),
            min_by("copies", struct(*RECORD_ORDER)).alias("rows_of_first"),
        )
    )


def _split_counts_by_outcome(counts: DataFrame, tenders: DataFrame) -> DataFrame:
    """Split counts by outcome. A new reg_number's first record is an insert; others are repeats."""

    def build_outcome_struct(outcome: Column, records: Column, rows: Column) -> Column:
        return struct(
            outcome.alias("outcome"), records.alias("records"), rows.alias("rows")
        )

    skip_reason = coalesce(
        "reject_reason", when(col("tender_id").isNotNull(), "already_stored")
    )
    is_first_day = col("fetch_date") == F.min("fetch_date").over(
        Window.partitionBy("reg_number")
    )
    inserts = col("inserts")
    inserted_rows = col("inserts") * col("rows_of_first")
    other_outcome = coalesce(skip_reason, lit("repeat"))
    outcomes = array(
        build_outcome_struct(lit("inserted"), inserts, inserted_rows),
        build_outcome_struct(
            other_outcome, col("records") - inserts, col("rows") - inserted_rows
        ),
    )
    return (
        counts.join(get_stored_numbers(tenders), "reg_number", "left")
        .withColumn("inserts", (skip_reason.isNull() & is_first_day).cast("bigint"))
        .select("fetch_date", inline(outcomes))
        .filter(col("records") > 0)
    )


def load_funnel_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count records per crawl day by outcome: inserted, repeat, already stored or reject reason."""
    lake = Lake(spark, input_dir)
    validated = cleaning.validate_records(
        lake.read_parallel(RAW_TENDERS), lake.dimensions
    )
    day_total = F.sum("record_count").over(Window.partitionBy("fetch_date"))
    return (
        _split_counts_by_outcome(
            _count_by_number_and_day(validated), lake.read(TENDERS)
        )
        .groupBy("fetch_date", "outcome")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("rows").alias("delivered_rows"),
        )
        .withColumn("day_share", col("record_count") / day_total)
    )


def tender_amendments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect price and closing date changes between scrapes, which an insert-only load misses.

    Each value is compared with the previous non-null value, so nulls never count as amendments.
    """
    records = Lake(spark, input_dir).read_parallel(RAW_TENDERS)
    typed = cleaning.type_card_fields(
        records.filter(fields.has_number(col("reg_number")))
    )
    last_non_null = {
        f"last_{name}": greatest(
            when(col(name).isNotNull(), struct(*RECORD_ORDER, name))
        )
        for name in ("price", "end_date")
    }
    scrapes = _select_distinct_records(
        typed, "reg_number", "fetched_at", "price", "end_date"
    )
    old_price = col("last_price.price")
    old_end_date = col("last_end_date.end_date")
    return (
        with_running_aggregates(
            scrapes,
            ["reg_number"],
            RECORD_ORDER,
            last_non_null,
            get_feed_numbers(records),
        )
        .select(
            "record_id",
            "reg_number",
            "fetched_at",
            old_price.alias("old_price"),
            col("price").alias("new_price"),
            old_end_date.alias("old_end_date"),
            col("end_date").alias("new_end_date"),
            (old_price != col("price")).eqNullSafe(True).alias("price_changed"),
            (old_end_date != col("end_date")).eqNullSafe(True).alias("end_changed"),
        )
        .filter(col("price_changed") | col("end_changed"))
    )
