"""Streaming jobs over the feed of scraped records.

Each record is evaluated as of its fetch time, so results do not depend on processing time or
batch boundaries. Records arrive in record_id order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size
from pyspark.sql.streaming import StreamingQuery

from tenderlake.functions.text import to_searchable_text
from tenderlake.operators import catalog, search
from tenderlake.operators.cleaning import clean_records, split_rejected_records
from tenderlake.operators.keys import keep_first
from tenderlake.plans.loading import insert_new_tenders
from tenderlake.plans.search import validate_searches
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import SEARCH_ALERTS, TENDER_FIELDS, TENDERS
from tenderlake.streaming.runner import run_batches, start_batches
from tenderlake.vocabulary import BIDDING, STANDING_PHRASES

STANDING_SEARCH = "standing_search"


def start_loading(
    records: DataFrame, lake: Lake, phrases: Sequence[str], every: str | None
) -> StreamingQuery:
    """Start the streaming query for `stream_standing_search_load`."""
    fetched_at = col("fetched_at")
    is_hit = (
        (col("stage_id") == lake.dimensions.stage_id(lit(BIDDING)))
        & search.in_default_window(fetched_at)
        & (
            size(search.matching_phrases(to_searchable_text("tender_name"), phrases))
            > 0
        )
    )

    def process_batch(batch: DataFrame) -> None:
        accepted, rejected = split_rejected_records(batch)
        insert_new_tenders(
            lake, accepted.filter("is_hit"), rejected, STANDING_SEARCH, ["record_id"]
        )

    cleaned = clean_records(records, lake.dimensions, fetched_at).withColumn(
        "is_hit", is_hit
    )
    return start_batches(cleaned, lake, STANDING_SEARCH, process_batch, every)


def stream_standing_search_load(
    records: DataFrame,
    input_dir: str,
    output_dir: str | None = None,
    *,
    phrases: Sequence[str] = STANDING_PHRASES,
    keep_running: bool = False,
    every: str = "24 hours",
) -> DataFrame:
    """Run the daily load: insert tenders that are open for bids and match a standing search phrase.

    The first match for each registration number is inserted, with one document row per listed
    file. Rejected records are quarantined. Returns all tenders inserted by this stream.
    """
    lake = Lake(records.sparkSession, input_dir, output_dir)
    start_loading(
        records, lake, phrases, every if keep_running else None
    ).awaitTermination()
    inserted = lake.read_or_empty(TENDERS).filter(col("loaded_by") == STANDING_SEARCH)
    return inserted.select(*TENDER_FIELDS, "record_id", "fetched_at")


def stream_search_alerts(
    records: DataFrame,
    input_dir: str,
    output_dir: str | None = None,
    *,
    keep_running: bool = False,
    every: str = "1 hour",
) -> DataFrame:
    """Write one alert per saved search and matching registration number not in the catalogue.

    Saved searches are read when the stream starts. Returns the search_alerts table.
    """
    lake = Lake(records.sparkSession, input_dir, output_dir)
    fetched_at = col("fetched_at")
    searches = validate_searches(lake)

    def process_batch(batch: DataFrame) -> None:
        accepted, _ = split_rejected_records(batch)
        hits = search.match_searches(
            accepted, searches, lake.dimensions, fetched_at, "record_id"
        )
        alerts = SEARCH_ALERTS.conform(hits.withColumn("matched_at", fetched_at))
        unique_alerts = keep_first(alerts, SEARCH_ALERTS.key, ["record_id"])
        stored_numbers = catalog.get_stored_numbers(lake.read_for(TENDERS, accepted))
        lake.insert_missing(
            SEARCH_ALERTS, unique_alerts.join(stored_numbers, "reg_number", "left_anti")
        )

    cleaned = clean_records(records, lake.dimensions, fetched_at)
    run_batches(
        cleaned, lake, "search_alerts", process_batch, every if keep_running else None
    )
    return lake.read_or_empty(SEARCH_ALERTS)
