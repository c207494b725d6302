"""Streaming jobs over the stage observation log."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tenderlake.concurrency import run_concurrently
from tenderlake.operators import stages
from tenderlake.operators.catalog import get_feed_numbers
from tenderlake.operators.keys import keep_last
from tenderlake.operators.sequences import greatest, with_running_aggregates
from tenderlake.operators.skew import prefilter_by_keys, salted_join
from tenderlake.operators.stages import OBSERVATION_ORDER
from tenderlake.plans import upkeep
from tenderlake.sources.bookmarks import Bookmark
from tenderlake.sources.folders import materialize, scratch_scope
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import (
    FOLLOWED_PARTS,
    LAST_STAGES,
    REJECTED_OBSERVATIONS,
    SEEN_POLLS,
    STAGE_NOTICES,
    TENDER_STAGES,
    TENDERS,
    WATCHED_TENDERS,
)
from tenderlake.streaming.runner import (
    run_batches,
    run_step,
    start_batches,
    watch_table_files,
)
from tenderlake.vocabulary import DEFAULT_AS_OF, OPEN_STAGE_IDS, POLL_INTERVAL_HOURS

_STAGE_KEY = list(TENDER_STAGES.key)


def _quarantine_invalid_observations(lake: Lake, batch: DataFrame) -> None:
    lake.insert_missing(
        REJECTED_OBSERVATIONS, stages.get_invalid_observations(batch, lake.dimensions)
    )


def stream_stage_refresh(
    observations: DataFrame,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    keep_running: bool = False,
    every: str = f"{POLL_INTERVAL_HOURS} hours",
) -> DataFrame:
    """Refresh the stages of due tenders from incoming observations, every 12 hours by default.

    Tenders due on the first run are snapshotted to watched_tenders, and that set stays fixed;
    `stream_due_stage_refresh` also covers later ones. A late-arriving observation never overwrites
    a newer one. Returns the current state of the watched tenders.
    """
    lake = Lake(observations.sparkSession, input_dir, output_dir)
    if not lake.exists(WATCHED_TENDERS):
        due_tenders = lake.read(TENDERS).filter(
            stages.is_due_for_refresh(lake.dimensions, as_of)
        )
        lake.replace(WATCHED_TENDERS, due_tenders)
    watched_tenders = lake.read(WATCHED_TENDERS)
    current_observation = struct(
        col("stage_observed_at").alias("fetched_at"),
        col("stage_observation_id").alias("observation_id"),
    )
    is_newer = (
        struct("winner.fetched_at", "winner.observation_id") > current_observation
    )

    def process_batch(batch: DataFrame) -> None:
        _quarantine_invalid_observations(lake, batch)
        polled_tenders = prefilter_by_keys(
            watched_tenders, get_feed_numbers(batch), "reg_number"
        )
        updates = stages.find_stage_updates(
            polled_tenders, batch, lake.dimensions, as_of
        )
        updates = materialize(updates.select(*_STAGE_KEY, "winner"))
        tenders = lake.read_for(TENDERS, updates).join(updates, _STAGE_KEY)
        upkeep.update_stages(lake, stages.apply_stage_updates(tenders.filter(is_newer)))

    run_batches(
        observations,
        lake,
        "stage_refresh",
        process_batch,
        every if keep_running else None,
    )
    baseline = watched_tenders.select(
        "tender_id", col("stage_id").alias("given_stage_id")
    )
    refreshed = lake.read(TENDERS).join(baseline, "tender_id")
    return refreshed.select(
        "tender_id",
        "reg_number",
        "stage_id",
        "stage_observed_at",
        (~col("stage_id").eqNullSafe(col("given_stage_id"))).alias("changed"),
    )


def _apply_polls(lake: Lake, polls: DataFrame) -> None:
    """Upsert tender stages, evaluating each poll against the tender's state before any polls."""
    tracked_stages = lake.read_for(TENDER_STAGES, polls).select(*_STAGE_KEY, "given")
    polled_tenders = lake.read_for(TENDERS, polls).join(
        tracked_stages, _STAGE_KEY, "left"
    )
    baseline = coalesce("given", struct("stage_id", "stage_observed_at"))
    required_columns = [*TENDER_STAGES.columns, "law_id", "placement_date", "end_date"]
    tenders = materialize(
        polled_tenders.withColumn("given", baseline).select(required_columns)
    )
    stale_tenders = stages.track_until_closed(tenders, polls, lake.dimensions)
    lake.merge(TENDER_STAGES, stages.apply_stage_updates(stale_tenders))


def _get_pending_polls(lake: Lake, bookmark: Bookmark) -> DataFrame | None:
    """Return stored polls for open tenders written since the last batch.

    Returns None if the bookmark has no unread parts or seen_polls does not exist yet.
    """
    if not bookmark.unread or not lake.exists(SEEN_POLLS):
        return None
    open_tenders = bookmark.rows().filter(col("stage_id").isin(*OPEN_STAGE_IDS))
    numbers = materialize(open_tenders.select("reg_number").distinct())
    polls = lake.read_for(SEEN_POLLS, numbers)
    pending = salted_join(
        polls, numbers, ["reg_number"], "left_semi", spread_by=["observation_id"]
    )
    return materialize(pending)


def _refresh_due_tenders(lake: Lake, batch: DataFrame) -> None:
    """Apply the batch's polls and backfill earlier polls for newly written tenders.

    A tender written too late for this batch stays unread in the bookmark until the next one.
    """
    upkeep.sync_input_catalogue(lake)
    bookmark = Bookmark(lake, FOLLOWED_PARTS)
    observations = batch.filter("path IS NULL")
    pending = _get_pending_polls(lake, bookmark)
    polls = materialize(stages.resolve_observed_stages(observations, lake.dimensions))
    run_concurrently(
        lake.spark,
        lambda: _apply_polls(
            lake, polls if pending is None else polls.unionByName(pending)
        ),
        lambda: lake.insert(SEEN_POLLS, polls),
        lambda: _quarantine_invalid_observations(lake, observations),
    )
    bookmark.advance()


def start_stage_refresh(
    observations: DataFrame, lake: Lake, every: str | None
) -> StreamingQuery:
    """Start the `stream_due_stage_refresh` query. Both new tenders and polls trigger batches."""
    events = observations.unionByName(
        watch_table_files(lake, TENDERS), allowMissingColumns=True
    )
    return start_batches(
        events, lake, "followed_stages", partial(_refresh_due_tenders, lake), every
    )


def backfill_pending_polls(lake: Lake) -> None:
    """Apply stored polls to tenders that arrived after the query's last batch."""

    def backfill() -> None:
        upkeep.sync_input_catalogue(lake)
        bookmark = Bookmark(lake, FOLLOWED_PARTS)
        if (pending := _get_pending_polls(lake, bookmark)) is not None:
            _apply_polls(lake, pending)
        bookmark.advance()

    with scratch_scope():
        run_step(lake, backfill)


def get_tracked_tenders(lake: Lake) -> DataFrame:
    """Return all tenders with their pre-tracking `old_stage_id` and applied `observation_id`."""
    tracked_stages = lake.read_or_empty(TENDER_STAGES).select(*_STAGE_KEY, "given")
    tracking_columns = {
        "old_stage_id": coalesce("given.stage_id", "stage_id"),
        "observation_id": when(col("given").isNotNull(), col("stage_observation_id")),
    }
    return (
        lake.read_or_empty(TENDERS)
        .join(tracked_stages, _STAGE_KEY, "left")
        .withColumns(tracking_columns)
    )


def stream_due_stage_refresh(
    observations: DataFrame,
    input_dir: str,
    output_dir: str | None = None,
    *,
    keep_running: bool = False,
    every: str = f"{POLL_INTERVAL_HOURS} hours",
) -> DataFrame:
    """Run the 12-hourly stage refresh on event time, tracking each tender once its bidding closes.

    Both the due check and the 60-day rule use each observation's own fetch time. Regardless of
    arrival order, the first observation that closes a tender is final; until then, the latest
    applies. Polls are persisted in seen_polls, so a tender added later to the input or output
    catalogue reaches the same stage as if it had been present from the start.

    Observations without a number or a known stage go to rejected_observations. Returns each
    tender's pre-tracking and current stage, with the observation that set the current one.
    """
    lake = Lake(observations.sparkSession, input_dir, output_dir)
    start_stage_refresh(
        observations, lake, every if keep_running else None
    ).awaitTermination()
    backfill_pending_polls(lake)
    return get_tracked_tenders(lake).select(
        "tender_id", "old_stage_id", "stage_id", "stage_observed_at", "observation_id"
    )


def _emit_stage_changes(lake: Lake, batch: DataFrame) -> None:
    """Emit stage changes, processing the batch in arrival order from each number's saved state."""
    previous_state = lake.read_for(LAST_STAGES, batch)
    observations = batch.distinct().withColumn("is_new", lit(True))
    observations = observations.unionByName(
        previous_state.withColumn("is_new", lit(False))
    )

    # Accept an observation only if it is newer than every earlier arrival; the newest of those is
    # its predecessor. This filters out stale, duplicate and replayed rows.
    observation = struct(*OBSERVATION_ORDER, "stage_id")
    running_max = {"previous": greatest(observation)}
    with_previous = with_running_aggregates(
        observations, ["reg_number"], ["is_new", "observation_id"], running_max, batch
    )
    is_newer = col("previous").isNull() | (observation > col("previous"))
    accepted = materialize(with_previous.filter(col("is_new") & is_newer))

    notices = accepted.filter(col("previous.stage_id") != col("stage_id")).select(
        "observation_id",
        "reg_number",
        col("previous.stage_id").alias("from_stage_id"),
        col("stage_id").alias("to_stage_id"),
        col("fetched_at").alias("changed_at"),
    )
    lake.insert_missing(STAGE_NOTICES, notices)
    # Update the state only after writing the notices, so a failure in between loses none.
    latest_stages = keep_last(
        LAST_STAGES.conform(accepted), ["reg_number"], OBSERVATION_ORDER
    )
    lake.merge(LAST_STAGES, latest_stages)


def stream_stage_changes(
    observations: DataFrame,
    input_dir: str,
    output_dir: str | None = None,
    *,
    keep_running: bool = False,
    every: str = "1 hour",
) -> DataFrame:
    """Emit change notices from stage polls, ignoring polls that arrive after newer ones.

    Each number's last stage is stored in a table rather than Spark's state store, because stateful
    operators would route all polls for a hot key through one task. Returns all stage_notices.
    """
    lake = Lake(observations.sparkSession, input_dir, output_dir)
    polls = stages.get_observed_stages(observations, lake.dimensions)
    interval = every if keep_running else None
    run_batches(
        polls,
        lake,
        "stage_changes",
        lambda batch: _emit_stage_changes(lake, batch),
        interval,
    )
    return lake.read_or_empty(STAGE_NOTICES)
