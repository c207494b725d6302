"""Catalog lookups and updates by tender number, with cost proportional to the request size.

A lookup reads only the buckets containing the requested numbers, and an update writes only to
tender_stages. Numbers are compared as strings, so leading zeros matter.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tenderlake.concurrency import run_concurrently
from tenderlake.functions.dates import to_timestamp_column
from tenderlake.operators import catalog, stages
from tenderlake.operators.skew import salted_join
from tenderlake.operators.stages import OBSERVATION_ORDER
from tenderlake.plans import upkeep
from tenderlake.sources import layout, name_index
from tenderlake.sources.folders import materialize
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import (
    DOCUMENTS,
    LAST_STAGES,
    NAME_INDEX,
    OBSERVATIONS,
    RAW_TENDERS,
    TENDER_STAGES,
    TENDERS,
    Table,
)
from tenderlake.vocabulary import DEFAULT_AS_OF

MIN_BUCKETS = 16

_CATALOG_TABLES = (TENDERS, TENDER_STAGES, DOCUMENTS)
_LOOKUP_COLUMNS = ("tender_id", "tender_name", "price", "stage_id", "stage_observed_at")


def _bucket_catalog_tables(lake: Lake, min_buckets: int) -> None:
    def bucket_table(table: Table) -> None:
        if lake.exists(table) and lake.bucket_count(table) < min_buckets:
            lake.compact(table, min_buckets)
        lake.adopt(table)

    run_concurrently(
        lake.spark, *(partial(bucket_table, table) for table in _CATALOG_TABLES)
    )


def index_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_buckets: int = MIN_BUCKETS,
) -> DataFrame:
    """Bucket the catalog tables by key and build the word index of tender names.

    Load jobs do both automatically once the catalog outgrows one bucket, and maintain them
    from then on. Returns the row count per table and bucket, which reveals any skew.
    """
    lake = Lake(spark, input_dir, output_dir)
    _bucket_catalog_tables(lake, min_buckets)
    name_index.build(lake)

    def get_row_buckets(table: Table) -> DataFrame:
        bucket = layout.bucket_column(table, lake.bucket_count(table) or 1)
        return lake.read_or_empty(table).select(
            lit(table.name).alias("table_name"), bucket
        )

    row_buckets = reduce(
        DataFrame.union, map(get_row_buckets, (*_CATALOG_TABLES, NAME_INDEX))
    )
    return row_buckets.groupBy(row_buckets.columns).agg(count("*").alias("row_count"))


def _lookup_by_number(lake: Lake, requests: DataFrame) -> DataFrame:
    reg_numbers = materialize(requests.select("reg_number").dropna().distinct())
    existing = lake.read_for(TENDERS, reg_numbers).select(
        "reg_number", *_LOOKUP_COLUMNS
    )
    matched = salted_join(
        existing, reg_numbers, ["reg_number"], "left_semi", spread_by=["tender_id"]
    )
    matched = materialize(matched)
    summary = catalog.summarize_by_number(
        matched, lake.read_for(DOCUMENTS, matched), *_LOOKUP_COLUMNS
    )
    return reg_numbers.join(summary, "reg_number", "left").fillna(
        0, ["row_count", "document_count"]
    )


def _update_stages(lake: Lake, updates: DataFrame) -> DataFrame:
    """Apply the latest update per tender number to outdated rows and return the updated rows."""
    valid_updates = LAST_STAGES.conform(updates).dropna(
        subset=["reg_number", "stage_id", "fetched_at"]
    )
    latest_observation = F.max(struct(*OBSERVATION_ORDER, "stage_id")).alias("winner")
    latest_updates = materialize(
        valid_updates.groupBy("reg_number").agg(latest_observation)
    )
    existing = TENDER_STAGES.conform(lake.read_for(TENDERS, latest_updates))
    outdated = (
        salted_join(existing, latest_updates, ["reg_number"], spread_by=["tender_id"])
        .filter("stage_observed_at IS NULL OR stage_observed_at < winner.fetched_at")
        .withColumn("old_stage_id", col("stage_id"))
    )
    updated = materialize(stages.apply_stage_updates(outdated))
    upkeep.update_stages(lake, updated)
    return updated


def _create_single_row_df(spark: SparkSession, **values) -> DataFrame:
    columns = [lit(value).alias(name) for name, value in values.items()]
    return spark.range(0, 1, 1, 1).select(columns)


def _read_observed_stages(lake: Lake) -> DataFrame:
    return stages.get_observed_stages(lake.read_parallel(OBSERVATIONS), lake.dimensions)


def lookup_tenders(
    spark: SparkSession,
    input_dir: str,
    *,
    reg_number: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Look up one `reg_number`, a DataFrame of `requests`, or all scraped feed numbers by default.

    Returns one row per number, with its tender and document counts and the fields of the tender with
    the lowest id. Unknown numbers have counts of 0 and nulls in the other columns.
    """
    lake = Lake(spark, input_dir)
    if reg_number is not None:
        requests = _create_single_row_df(spark, reg_number=reg_number)
    elif requests is None:
        requests = catalog.get_feed_numbers(lake.read(RAW_TENDERS))
    return _lookup_by_number(lake, requests)


def set_tender_stages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    reg_number: str | None = None,
    stage: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    updates: DataFrame | None = None,
) -> DataFrame:
    """Set the `stage` of one `reg_number`, or apply `updates` (all stage observations by default).

    Each update has a reg_number, a stage_id and an observation time: fetched_at, or `as_of` for a
    single update. The latest update per number applies to every matching tender not refreshed since,
    regardless of law, dates or current stage. Unknown numbers are ignored, and an unknown `stage`
    raises ValueError. Returns the updated tenders, so a rerun returns no rows.
    """
    lake = Lake(spark, input_dir, output_dir)
    if (reg_number is None) != (stage is None):
        raise ValueError("A single update needs both a number and a stage.")
    if reg_number is not None:
        observation = {
            "stage_id": lake.dimensions.stage_id(lit(stage)),
            "fetched_at": to_timestamp_column(as_of),
        }
        updates = _create_single_row_df(spark, reg_number=reg_number, **observation)
        if updates.first().stage_id is None:
            raise ValueError(f"Unknown stage: {stage}")
    updated = _update_stages(
        lake, _read_observed_stages(lake) if updates is None else updates
    )
    return updated.select(
        *TENDER_STAGES.key, "old_stage_id", "stage_id", "stage_observed_at"
    )


def lookup_and_update_by_number(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_buckets: int = MIN_BUCKETS,
) -> DataFrame:
    """Apply the stage observations, then look up every number in them or in the scraped feed.

    Buckets the catalog first if needed. The remaining steps match `set_tender_stages` and
    `lookup_tenders`, which can serve later requests from the same output directory.
    """
    lake = Lake(spark, input_dir, output_dir)
    observed_stages, _ = run_concurrently(
        spark,
        lambda: materialize(_read_observed_stages(lake)),
        lambda: _bucket_catalog_tables(lake, min_buckets),
    )
    _update_stages(lake, observed_stages)
    scraped_numbers = catalog.get_feed_numbers(lake.read(RAW_TENDERS))
    return _lookup_by_number(
        lake, scraped_numbers.union(observed_stages.select("reg_number"))
    )
