"""Jobs that refresh the stages of stored tenders and report on stage transitions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tenderlake.concurrency import run_concurrently
from tenderlake.functions.dates import (
    day_start,
    hours_between,
    to_timestamp_column,
    utc_date,
)
from tenderlake.functions.fields import first_number, format_date
from tenderlake.operators import stages
from tenderlake.operators.assembly import CARD_ORDER
from tenderlake.operators.extraction import parse_result_cards
from tenderlake.operators.sequences import (
    join_aggregates_as_of,
    exact_quantiles,
    greatest,
    with_running_aggregates,
)
from tenderlake.operators.stages import OBSERVATION_ORDER
from tenderlake.plans import upkeep
from tenderlake.sources.folders import materialize
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import (
    OBSERVATIONS,
    PAGES,
    REJECTED_OBSERVATIONS,
    STAGE_HISTORY,
    TENDERS,
)
from tenderlake.vocabulary import (
    CLOSED_STAGE_IDS,
    DEFAULT_AS_OF,
    POLL_INTERVAL_HOURS,
    STALE_AFTER_DAYS,
)


def _read_due_tenders(
    lake: Lake, as_of: datetime, numbers: DataFrame | None = None
) -> DataFrame:
    return lake.read(TENDERS, numbers).filter(
        stages.is_due_for_refresh(lake.dimensions, as_of)
    )


def _read_stage_observations(lake: Lake) -> DataFrame:
    return stages.get_observed_stages(lake.read_parallel(OBSERVATIONS), lake.dimensions)


def _observation_struct() -> Column:
    return struct(*OBSERVATION_ORDER, "stage_id")


def refresh_candidates(
    spark: SparkSession, input_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the open tenders whose bidding has closed, with the lookup fields the poller needs."""
    lake = Lake(spark, input_dir)
    return _read_due_tenders(lake, as_of).select(
        "tender_id",
        "reg_number",
        "law_id",
        lake.dimensions.law(col("law_id")).alias("law"),
        "stage_id",
        "placement_date",
        format_date("placement_date").alias("placed_from_text"),
    )


def refresh_stages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    reg_number: str | None = None,
) -> DataFrame:
    """Merge polled stages into the tenders due for refresh, optionally filtered by `reg_number`.

    A tender still observed as open 60 days after placement is cancelled. Observations without a
    registration number or a known stage go to rejected_observations. Returns every tender's old
    and new stage, with the observation applied in this run.
    """
    lake = Lake(spark, input_dir, output_dir)
    observations = lake.read_parallel(OBSERVATIONS)
    if reg_number is None:
        due_tenders = _read_due_tenders(lake, as_of)
    else:
        numbers = spark.range(0, 1, 1, 1).select(lit(reg_number).alias("reg_number"))
        due_tenders = _read_due_tenders(lake, as_of, numbers).filter(
            col("reg_number") == reg_number
        )
        observations = observations.filter(col("reg_number").contains(reg_number))
    invalid_observations = stages.get_invalid_observations(
        observations, lake.dimensions
    )
    updated, *_ = run_concurrently(
        spark,
        lambda: materialize(
            stages.get_refreshed_tenders(
                due_tenders, observations, lake.dimensions, as_of
            )
        ),
        lambda: lake.insert_missing(REJECTED_OBSERVATIONS, invalid_observations),
        lambda: lake.adopt(TENDERS),
    )
    upkeep.update_stages(lake, updated)
    return stages.with_old_stage(lake.read(TENDERS), updated).select(
        "tender_id",
        "old_stage_id",
        "stage_id",
        "stage_observed_at",
        "winner.observation_id",
    )


def refresh_stages_from_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh stages using result cards as observations. Returns only the refreshed tenders."""
    lake = Lake(spark, input_dir, output_dir)
    cards = parse_result_cards(lake.read_parallel(PAGES))
    due_tenders = _read_due_tenders(lake, as_of)
    updated = materialize(
        stages.get_refreshed_tenders(
            due_tenders, cards, lake.dimensions, as_of, CARD_ORDER
        )
    )
    upkeep.update_stages(lake, updated)
    return stages.with_old_stage(lake.read(TENDERS), updated, "inner").select(
        "tender_id",
        "reg_number",
        "old_stage_id",
        "stage_id",
        "stage_observed_at",
        "winner.fetch_id",
    )


def expire_stale_tenders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Cancel the tenders that are still open `days` after their placement.

    Only their stages are written. Returns every tender's old and new stage, along with the stage
    the legacy rule would have assigned.
    """
    lake = Lake(spark, input_dir, output_dir)
    new_stage_id, legacy_stage_id = (
        stages.expired_stage_id(lake.dimensions, as_of, days, legacy)
        for legacy in (False, True)
    )
    stage_columns = {"old_stage_id": col("stage_id"), "stage_id": new_stage_id}
    changed = (
        lake.read(TENDERS)
        .withColumns(stage_columns)
        .filter("NOT stage_id <=> old_stage_id")
    )
    upkeep.update_stages(lake, changed)
    tenders = lake.read(TENDERS)
    return tenders.join(
        changed.select("tender_id", "old_stage_id"), "tender_id", "left"
    ).select(
        "tender_id",
        coalesce("old_stage_id", "stage_id").alias("old_stage_id"),
        "stage_id",
        legacy_stage_id.alias("legacy_stage_id"),
    )


def latest_stage_observation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest polled stage per registration number, even if it has no stored tender."""
    observations = _read_stage_observations(Lake(spark, input_dir)).distinct()
    latest = F.max(_observation_struct())
    return observations.groupBy("reg_number").agg(
        latest.stage_id.alias("stage_id"),
        latest.observation_id.alias("observation_id"),
        F.min("fetched_at").alias("first_seen_at"),
        latest.fetched_at.alias("last_seen_at"),
        count("*").alias("observation_count"),
    )


def stage_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and write the periods that each registration number spent in each stage."""
    lake = Lake(spark, input_dir, output_dir)
    periods = stages.build_stage_periods(
        lake.read_parallel(OBSERVATIONS), lake.dimensions
    )
    return lake.replace(STAGE_HISTORY, periods)


def stage_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count stage transitions, with the exact median and p90 of hours spent in the source stage."""
    lake = Lake(spark, input_dir)
    transition_key = ["from_stage_id", "to_stage_id"]
    periods = stages.build_stage_periods(
        lake.read_parallel(OBSERVATIONS), lake.dimensions
    )
    transitions = materialize(
        periods.filter(col("next_stage_id").isNotNull()).select(
            "reg_number",
            col("stage_id").alias("from_stage_id"),
            col("next_stage_id").alias("to_stage_id"),
            hours_between("valid_from", "valid_to").alias("hours"),
        )
    )
    tender_counts = transitions.groupBy(transition_key).agg(
        count_distinct("reg_number").alias("tender_count")
    )
    duration_stats = exact_quantiles(
        transitions, transition_key, "hours", {"median": 0.5, "p90": 0.9}
    )
    outgoing_count = F.sum("row_count").over(Window.partitionBy("from_stage_id"))
    return duration_stats.join(tender_counts, transition_key).select(
        *transition_key,
        col("row_count").alias("move_count"),
        "tender_count",
        (col("row_count") / outgoing_count).alias("move_share"),
        col("median.value").alias("median_hours"),
        col("p90.value").alias("p90_hours"),
    )


def stage_at_bid_close(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each tender's last known stage at bid close and its first closed stage after that."""
    lake = Lake(spark, input_dir)
    daily_stages = (
        _read_stage_observations(lake)
        .groupBy("reg_number", utc_date("fetched_at").alias("day"))
        .agg(
            F.max(_observation_struct()).alias("last"),
            F.min(
                when(col("stage_id").isin(*CLOSED_STAGE_IDS), _observation_struct())
            ).alias("first_closed"),
        )
    )
    cutoffs = lake.read(TENDERS).select(
        "tender_id", "reg_number", date_add("end_date", 1).alias("day")
    )
    matched = join_aggregates_as_of(
        cutoffs.dropna(),
        daily_stages,
        ["reg_number"],
        "day",
        spread_by=["tender_id"],
        before={"known": F.max("last")},
        onward={"outcome": F.min("first_closed"), "later_days": count("last")},
    )
    return matched.filter(col("known").isNotNull() | (col("later_days") > 0)).select(
        "tender_id",
        col("known.stage_id").alias("known_stage_id"),
        col("known.fetched_at").alias("known_at"),
        col("outcome.stage_id").alias("outcome_stage_id"),
        col("outcome.fetched_at").alias("outcome_at"),
        hours_between(day_start("day"), "outcome.fetched_at").alias("hours_to_outcome"),
    )


def refresh_lag(
    spark: SparkSession, input_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report each due tender's longest polling gap and whether a poll is overdue at `as_of`."""
    lake = Lake(spark, input_dir)
    now = to_timestamp_column(as_of)
    polls = (
        lake.read(OBSERVATIONS)
        .select(first_number("reg_number").alias("reg_number"), "fetched_at")
        .filter(col("reg_number").isNotNull() & (col("fetched_at") <= now))
    )
    # In reverse chronological order, the preceding row is the next poll.
    polls_with_age = polls.distinct().withColumn("age", -unix_micros("fetched_at"))
    next_poll_agg = {"next": greatest(struct("age", "fetched_at"))}
    gap_hours = hours_between("fetched_at", coalesce("next.fetched_at", now))
    daily_polls = (
        with_running_aggregates(
            polls_with_age, ["reg_number"], ["age"], next_poll_agg, census=polls
        )
        .groupBy("reg_number", utc_date("fetched_at").alias("end_date"))
        .agg(
            count("*").alias("polls"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
            F.max(gap_hours).alias("silence"),
        )
    )
    since_due_aggs = {
        "poll_count": F.sum("polls"),
        "first_poll_at": F.min("first"),
        "last_poll_at": F.max("last"),
        "longest_silence": F.max("silence"),
    }
    due_tenders = _read_due_tenders(lake, as_of).select(
        "tender_id", "reg_number", "end_date"
    )
    poll_stats = join_aggregates_as_of(
        due_tenders,
        daily_polls,
        ["reg_number"],
        "end_date",
        spread_by=["tender_id"],
        onward=since_due_aggs,
    )
    due_at = day_start("end_date")
    first_gap_hours = hours_between(due_at, coalesce("first_poll_at", now))
    lag_hours = hours_between(coalesce("last_poll_at", due_at), now)
    return poll_stats.select(
        "tender_id",
        zeroifnull("poll_count").alias("poll_count"),
        "last_poll_at",
        F.greatest(first_gap_hours, "longest_silence").alias("longest_gap_hours"),
        lag_hours.alias("lag_hours"),
        (lag_hours > POLL_INTERVAL_HOURS).alias("overdue"),
    )
