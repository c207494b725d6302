"""Run the recurring load and stage refresh jobs as a single service."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tenderlake.operators import catalog
from tenderlake.plans import upkeep
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import DOCUMENTS
from tenderlake.streaming import observations as refresh
from tenderlake.streaming import records as load
from tenderlake.vocabulary import POLL_INTERVAL_HOURS, STANDING_PHRASES


def stream_load_and_refresh(
    records: DataFrame,
    observations: DataFrame,
    input_dir: str,
    output_dir: str | None = None,
    *,
    phrases: Sequence[str] = STANDING_PHRASES,
    keep_running: bool = False,
    load_every: str = "24 hours",
    refresh_every: str = f"{POLL_INTERVAL_HOURS} hours",
) -> DataFrame:
    """Run the daily load and the 12-hourly stage refresh concurrently on one catalogue.

    The queries are those of `stream_standing_search_load` and `stream_due_stage_refresh` and use
    the same checkpoints, so either can also resume on its own or in another application. They write
    to different tables, and a poll stays pending until its tender is loaded, so their relative
    progress does not matter. If one fails, the other is stopped, and both resume on restart.

    Returns one row per registration number in the catalogue, with its tender and document counts,
    its source record, and the stage of its lowest tender id with the observation that set it.
    """
    spark = records.sparkSession
    lake = Lake(spark, input_dir, output_dir)
    upkeep.sync_input_catalogue(lake)
    load_lake = Lake(spark, input_dir, lake.output_dir)
    with ExitStack() as stack:
        load_query = load.start_loading(
            records, load_lake, phrases, load_every if keep_running else None
        )
        stack.callback(load_query.stop)
        interval = refresh_every if keep_running else None
        refresh_query = refresh.start_stage_refresh(observations, lake, interval)
        stack.callback(refresh_query.stop)
        while not all(
            [query.awaitTermination(1) for query in (load_query, refresh_query)]
        ):
            pass
    refresh.backfill_pending_polls(lake)

    record_id = when(col("loaded_by") == load.STANDING_SEARCH, col("record_id"))
    return catalog.summarize_by_number(
        refresh.get_tracked_tenders(lake).withColumn("record_id", record_id),
        lake.read_or_empty(DOCUMENTS),
        "record_id",
        "stage_id",
        "stage_observed_at",
        "observation_id",
    )
