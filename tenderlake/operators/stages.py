"""Operators for tender stage observations, expiry, updates and history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from tenderlake.functions.dates import to_utc_date, is_older_than, utc_date
from tenderlake.functions.fields import first_number, has_number, parse_date
from tenderlake.functions.text import strip
from tenderlake.operators.catalog import get_feed_numbers
from tenderlake.operators.sequences import (
    join_aggregates_as_of,
    greatest,
    total,
    with_running_aggregates,
)
from tenderlake.operators.skew import broadcast_or_salted_join
from tenderlake.sources.dimensions import Dimensions
from tenderlake.sources.schemas import LAWS
from tenderlake.vocabulary import CANCELLED, OPEN_STAGE_IDS, STALE_AFTER_DAYS

OBSERVATION_ORDER = ("fetched_at", "observation_id")


def expired_stage_id(
    dimensions: Dimensions,
    as_of: datetime | Column,
    days: int = STALE_AFTER_DAYS,
    legacy: bool = False,
) -> Column:
    """Return the row's stage_id, or the cancelled ID if still open `days` after placement_date.

    The `legacy` rule cancels every tender of that age, including completed ones.
    """
    stage_id = col("stage_id")
    can_expire = stage_id.isNotNull() if legacy else stage_id.isin(*OPEN_STAGE_IDS)
    is_expired = can_expire & is_older_than("placement_date", days, as_of)
    return when(is_expired, dimensions.stage_id(lit(CANCELLED))).otherwise(stage_id)


def is_due_for_refresh(dimensions: Dimensions, as_of: datetime) -> Column:
    """Check whether a stored tender with a known law is still open after bidding has closed."""
    return (
        col("stage_id").isin(*OPEN_STAGE_IDS)
        & (col("end_date") <= to_utc_date(as_of))
        & dimensions.has_id(LAWS, col("law_id"))
    )


def _is_valid_observation(dimensions: Dimensions) -> Column:
    return (
        has_number(col("reg_number")) & dimensions.stage_id(strip("stage")).isNotNull()
    )


def get_invalid_observations(
    observations: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return raw observations that lack a reg_number or a known stage, with a `reject_reason`."""
    reason = when(has_number(col("reg_number")), "unknown_stage").otherwise("no_number")
    return observations.filter(~_is_valid_observation(dimensions)).withColumn(
        "reject_reason", reason
    )


def get_valid_observations(
    observations: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Keep valid observations, clean reg_number and law, and add placement_date and stage_id."""
    return observations.filter(_is_valid_observation(dimensions)).withColumns(
        {
            "reg_number": first_number("reg_number"),
            "law": strip("law"),
            "placement_date": parse_date("date_placed"),
            "stage_id": dimensions.stage_id(strip("stage")),
        }
    )


def get_observed_stages(observations: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Select reg_number, ordering columns and stage_id of valid observations, keeping duplicates."""
    valid_observations = get_valid_observations(observations, dimensions)
    return valid_observations.select("reg_number", *OBSERVATION_ORDER, "stage_id")


def find_stage_updates(
    candidates: DataFrame,
    observations: DataFrame,
    dimensions: Dimensions,
    as_of: datetime,
    order_by: Sequence[str] = OBSERVATION_ORDER,
) -> DataFrame:
    """Return candidates that have an update, with a `winner` struct of `order_by` and stage_id.

    An observation qualifies if it matches on reg_number and law, its placement date is no earlier
    than the candidate's, and it is newer than the last refresh. The latest one is selected.
    Observations are pre-aggregated to one row per reg_number, law and placement date before the join.
    """
    join_keys = ["reg_number", "law"]
    stage_update = struct(
        *order_by, expired_stage_id(dimensions, as_of).alias("stage_id")
    )
    latest_observations = (
        get_valid_observations(observations, dimensions)
        .groupBy(*join_keys, "placement_date")
        .agg(F.max(stage_update).alias("latest"))
    )
    matched = join_aggregates_as_of(
        candidates.withColumn("law", dimensions.law(col("law_id"))),
        latest_observations,
        join_keys,
        "placement_date",
        spread_by=["tender_id"],
        onward={"winner": F.max("latest")},
    )
    refreshed_at = col("stage_observed_at")
    is_newer = refreshed_at.isNull() | (refreshed_at < col("winner.fetched_at"))
    return matched.filter(col("winner").isNotNull() & is_newer).drop("law")


def apply_stage_updates(tenders: DataFrame) -> DataFrame:
    """Update the stage columns from the `winner` struct wherever it is not null."""
    winner = col("winner")
    has_observation_id = "observation_id" in tenders.schema["winner"].dataType.names
    updates = {
        "stage_id": winner.stage_id,
        "stage_observed_at": winner.fetched_at,
        "stage_observation_id": (
            winner.observation_id if has_observation_id else lit(None)
        ),
    }
    return tenders.withColumns(
        {
            name: when(winner.isNull(), col(name)).otherwise(value)
            for name, value in updates.items()
        }
    )


def get_refreshed_tenders(
    candidates: DataFrame,
    observations: DataFrame,
    dimensions: Dimensions,
    as_of: datetime,
    order_by: Sequence[str] = OBSERVATION_ORDER,
) -> DataFrame:
    """Find and apply stage updates, returning only the updated tenders with their `old_stage_id`."""
    updates = find_stage_updates(candidates, observations, dimensions, as_of, order_by)
    return apply_stage_updates(updates.withColumn("old_stage_id", col("stage_id")))


def with_old_stage(
    tenders: DataFrame, updated: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `old_stage_id` and `winner` from the updated rows. `old_stage_id` defaults to stage_id."""
    joined = tenders.join(
        updated.select("tender_id", "old_stage_id", "winner"), "tender_id", how
    )
    return joined.withColumn("old_stage_id", coalesce("old_stage_id", "stage_id"))


def _precedence(stage_id: Column, fetched_at: Column, observation_id: Column) -> Column:
    """Build a sort key whose maximum is the earliest closed observation, else the latest open one."""
    is_closed = ~stage_id.isin(*OPEN_STAGE_IDS)
    direction = when(is_closed, -1).otherwise(1)
    time_key = direction * unix_micros(fetched_at)
    tiebreaker = direction * observation_id
    return struct(
        is_closed.alias("closes"), time_key.alias("moment"), tiebreaker.alias("tie")
    )


def resolve_observed_stages(
    observations: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return valid observations with expiry applied to stage_id as of each row's fetched_at."""
    stage_id = expired_stage_id(dimensions, col("fetched_at")).alias("stage_id")
    return get_valid_observations(observations, dimensions).select(
        "reg_number",
        "law",
        *OBSERVATION_ORDER,
        stage_id,
        col("placement_date").alias("placed")
    )


def track_until_closed(
    tenders: DataFrame, observations: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return the tenders that get a new `winner` from the output of `resolve_observed_stages`.

    `given` holds each tender's stage_id and stage_observed_at from before tracking began.
    An observation qualifies as in `find_stage_updates`, if the tender was due for refresh at fetch
    time. `winner` is a max aggregate, so out-of-order and duplicate observations are safe.
    """
    fetched_at = col("fetched_at")
    tracked = tenders.filter(col("given.stage_id").isin(*OPEN_STAGE_IDS)).select(
        "tender_id",
        "reg_number",
        dimensions.law(col("law_id")).alias("law"),
        "placement_date",
        "end_date",
        "given.stage_observed_at",
    )
    rank = _precedence(col("stage_id"), *map(col, OBSERVATION_ORDER)).alias("rank")
    top_ranked = (
        broadcast_or_salted_join(
            observations, tracked, ["reg_number", "law"], spread_by=OBSERVATION_ORDER
        )
        .filter(
            (col("end_date") <= utc_date(fetched_at)) & expr("placed >= placement_date")
        )
        .filter("stage_observed_at IS NULL OR stage_observed_at < fetched_at")
        .groupBy("tender_id")
        .agg(F.max(struct(rank, *OBSERVATION_ORDER, "stage_id")).alias("winner"))
    )
    current_rank = _precedence(
        *map(col, ("stage_id", "stage_observed_at", "stage_observation_id"))
    )
    return tenders.join(top_ranked, "tender_id").filter(
        col("winner.rank") > current_rank
    )


def build_stage_periods(observations: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Group each reg_number's consecutive valid observations of the same stage into periods."""
    observed_stages = get_observed_stages(observations, dimensions).distinct()
    feed_numbers = get_feed_numbers(observations)
    is_period_start = ~col("previous.stage_id").eqNullSafe(col("stage_id"))
    aggregates = {
        "previous": greatest(struct(*OBSERVATION_ORDER, "stage_id")),
        "earlier_starts": total(is_period_start.cast("int")),
    }
    annotated = with_running_aggregates(
        observed_stages, ["reg_number"], OBSERVATION_ORDER, aggregates, feed_numbers
    )

    # The first observation of a period also supplies the previous period's end time.
    current_period = col("earlier_starts") + is_period_start.cast("int")
    periods = sequence(F.greatest("earlier_starts", lit(1)), current_period)
    is_in_period = col("period_no") == current_period
    return (
        annotated.withColumn("period_no", explode(periods))
        .groupBy("reg_number", "period_no")
        .agg(
            F.max(when(is_in_period, col("stage_id"))).alias("stage_id"),
            F.min("fetched_at").alias("valid_from"),
            F.max(when(~is_in_period, col("fetched_at"))).alias("valid_to"),
            count_if(is_in_period).alias("observation_count"),
            F.max(when(~is_in_period, col("stage_id"))).alias("next_stage_id"),
        )
    )
