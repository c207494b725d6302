"""Streaming jobs over the page fetch log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    octet_length,
    struct,
    when,
)

from tenderlake.concurrency import run_concurrently
from tenderlake.functions.dates import hour_start
from tenderlake.functions.fields import first_number
from tenderlake.functions.paths import documents_url, page_kind
from tenderlake.operators import attachments, catalog, extraction
from tenderlake.operators.assembly import (
    CARD_KEY,
    CARD_ORDER,
    FETCH_ORDER,
    join_details,
    extract_tender_links,
    supported_detail_url,
)
from tenderlake.operators.cleaning import clean_records, split_rejected_records
from tenderlake.operators.keys import keep_first, keep_last
from tenderlake.operators.search import RequestFilter, SearchRequest
from tenderlake.operators.skew import (
    broadcast_if_small,
    broadcast_or_salted_join,
    prefilter_by_keys,
)
from tenderlake.plans import upkeep
from tenderlake.plans.storing import resolve_storage_location
from tenderlake.sources import name_index
from tenderlake.sources.folders import materialize
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import (
    AWAITED_LINKS,
    CONVERSION_QUEUE,
    CRAWL_HEALTH,
    LOADED_TENDERS,
    REJECTED_CARDS,
    SEEN_CARDS,
    SEEN_DETAILS,
    SEEN_LISTINGS,
    TENDER_FIELDS,
    TENDERS,
)
from tenderlake.sources.url_index import UrlIndex
from tenderlake.streaming import downloads as download_stream
from tenderlake.streaming.runner import run_streaming_aggregate, run_batches
from tenderlake.vocabulary import DEFAULT_AS_OF, DOCUMENT_PREFIX, PORTAL_URL

_PAGE_STREAM = "page_stream"

# Tender columns derived from the top-ranked card and its detail page.
_PAGE_DERIVED_COLUMNS = (*TENDER_FIELDS, *CARD_ORDER, "detail_url")

_CARDS_BY_DETAIL_PAGE = UrlIndex(SEEN_CARDS, lambda: col("detail_url"))
_STREAM_TENDERS_BY_DOCUMENTS_PAGE = UrlIndex(
    LOADED_TENDERS,
    lambda: when(col("loaded_by") == _PAGE_STREAM, documents_url("detail_url")),
)


def _parse_pages(
    pages: DataFrame, **extra_extractors: extraction.PageExtractor
) -> DataFrame:
    """Parse each page once. Cards can link to any URL, so extract detail fields from every page."""
    cards = extraction.build_card_extractor()
    fields = extraction.build_field_extractor()
    return extraction.extract_from_pages(
        pages, cards=cards, fields=fields, **extra_extractors
    )


def _read_stream_tenders(lake: Lake) -> DataFrame:
    return lake.read_or_empty(TENDERS).filter(col("loaded_by") == _PAGE_STREAM)


def _get_affected_cards(
    lake: Lake, parsed_pages: DataFrame, portal_url: str
) -> DataFrame:
    """Store the batch's cards and detail pages, and return all cards for each affected `number`.

    A card without a number is keyed by its URL so it can still be joined to its detail page.
    Cards in the batch with no supported detail URL are also returned, with a null `number`.
    """
    number = coalesce(first_number("reg_number"), "detail_url")
    number = when(supported_detail_url().isNotNull(), number)
    cards = materialize(
        extraction.explode_cards(parsed_pages, portal_url).withColumn("number", number)
    )
    details = extraction.flatten_fields(parsed_pages)
    # Store both sides of the join, since either can arrive arbitrarily late.
    run_concurrently(
        lake.spark,
        lambda: lake.insert_missing(SEEN_CARDS, cards.dropna(subset="number")),
        lambda: lake.insert_missing(
            SEEN_DETAILS, keep_last(details, ["url"], FETCH_ORDER)
        ),
    )
    detail_numbers = _CARDS_BY_DETAIL_PAGE.numbers(lake, details)
    numbers = materialize(cards.select("number").union(detail_numbers).distinct())
    seen_cards = lake.read(SEEN_CARDS, numbers)
    seen_cards = broadcast_or_salted_join(
        seen_cards, numbers, ["number"], "left_semi", spread_by=CARD_KEY
    )
    return materialize(seen_cards.unionByName(cards.filter(col("number").isNull())))


def _reconcile_tenders(lake: Lake, records: DataFrame) -> None:
    """Re-evaluate each `reg_number` in `records` and insert, update or delete this stream's rows.

    Only changed rows are written. Stages set after the initial load are preserved.
    """
    is_loadable = col("reject_reason").isNull() & col("is_found").eqNullSafe(True)
    best_records = keep_first(
        records.drop("raw"), ["reg_number"], [~is_loadable, *CARD_ORDER]
    )
    stored_tenders = lake.read_for(LOADED_TENDERS, records)
    existing = stored_tenders.groupBy("reg_number").agg(
        F.min("tender_id").alias("own_id"),
        bool_and(col("loaded_by").eqNullSafe(_PAGE_STREAM)).alias("is_own"),
        min_by(struct(*_PAGE_DERIVED_COLUMNS), "tender_id").alias("loaded"),
    )
    is_unchanged = expr(
        " AND ".join(f"loaded.{name} <=> {name}" for name in _PAGE_DERIVED_COLUMNS)
    )
    is_outdated = col("is_own") & ~(is_loadable & is_unchanged)
    needs_write = when(col("own_id").isNull(), is_loadable).otherwise(is_outdated)
    changes = materialize(
        best_records.join(existing, "reg_number", "left")
        .filter(needs_write)
        .drop("loaded")
    )

    used_ids = upkeep.used_tender_ids(lake)
    upserts = catalog.build_tender_rows(
        changes.filter(is_loadable), used_ids, _PAGE_STREAM
    )
    upserts = upserts.withColumn("tender_id", coalesce("own_id", "tender_id"))
    deletes = changes.filter(~is_loadable).select(col("own_id").alias("tender_id"))
    lake.merge(TENDERS, upserts, deletes)
    name_index.refresh_if_needed(lake)


def _update_quarantine(lake: Lake, records: DataFrame) -> None:
    """Update rejected_cards for these records, removing any cards that are now valid."""
    existing = prefilter_by_keys(
        lake.read_or_empty(REJECTED_CARDS, records), records, *CARD_KEY
    )
    existing = existing.join(records, list(CARD_KEY), "left_semi")
    lake.exchange(REJECTED_CARDS, existing, split_rejected_records(records)[1])


def _load_batch(
    lake: Lake,
    parsed_pages: DataFrame,
    portal_url: str,
    as_of: datetime | Column,
    request_filter: RequestFilter | None = None,
) -> DataFrame:
    """Apply a batch to the catalogue and quarantine. Return the affected registration numbers."""
    cards = _get_affected_cards(lake, parsed_pages, portal_url)
    urls = cards.select(col("detail_url").alias("url"))
    details = lake.read_for(SEEN_DETAILS, urls)
    records = materialize(
        clean_records(join_details(cards, details), lake.dimensions, as_of)
    )
    candidates = records.filter(col("number") == col("reg_number"))
    all_matched = candidates.withColumn("is_found", lit(True))
    flagged = request_filter.mark(candidates, as_of) if request_filter else all_matched
    run_concurrently(
        lake.spark,
        lambda: _reconcile_tenders(lake, flagged),
        lambda: _update_quarantine(lake, records),
    )
    return candidates.select("reg_number")


def stream_load_from_pages(
    pages: DataFrame,
    input_dir: str,
    output_dir: str | None = None,
    *,
    portal_url: str = PORTAL_URL,
    as_of: datetime = DEFAULT_AS_OF,
    keep_running: bool = False,
    every: str = "1 hour",
) -> DataFrame:
    """Load tenders from pages arriving in any order, producing the same result as the batch load.

    Rows inserted by this stream are updated or deleted when a late card or a newer detail page
    changes that result. Other rows are never modified. Invalid or still incomplete cards go to
    rejected_cards. All cards are evaluated at a fixed `as_of`; to use each card's fetch time and
    store files, see `stream_load_with_documents`. Returns the tenders loaded by this stream.
    """
    lake = Lake(pages.sparkSession, input_dir, output_dir)

    def process_batch(batch: DataFrame) -> None:
        _load_batch(lake, batch, portal_url, as_of)

    run_batches(
        _parse_pages(pages),
        lake,
        _PAGE_STREAM,
        process_batch,
        every if keep_running else None,
    )
    return _read_stream_tenders(lake).select(*TENDER_FIELDS, *CARD_KEY)


def _refresh_links(
    lake: Lake, updated_numbers: DataFrame, listings: DataFrame
) -> DataFrame:
    """Refresh links for updated tenders and those with a new documents page. Return their numbers."""
    listing_numbers = _STREAM_TENDERS_BY_DOCUMENTS_PAGE.numbers(lake, listings)
    affected = materialize(updated_numbers.union(listing_numbers).distinct())
    tenders = lake.read(TENDERS, affected)
    tenders = tenders.join(broadcast_if_small(affected), "reg_number", "left_semi")
    tenders = materialize(
        tenders.select("tender_id", "reg_number", "detail_url", "loaded_by")
    )

    is_from_stream = col("loaded_by").eqNullSafe(_PAGE_STREAM)
    numbers = broadcast_if_small(
        affected.join(tenders.filter(~is_from_stream), "reg_number", "left_anti")
    )
    listing_urls = tenders.select(documents_url("detail_url").alias("url"))
    seen_listings = lake.read_for(SEEN_LISTINGS, listing_urls)
    links = attachments.deduplicate_links(
        extract_tender_links(tenders.filter(is_from_stream), seen_listings), "tender_id"
    )
    existing = lake.read_or_empty(AWAITED_LINKS, affected).join(
        numbers, "reg_number", "left_semi"
    )
    lake.exchange(AWAITED_LINKS, existing, materialize(AWAITED_LINKS.conform(links)))
    return numbers


def stream_load_with_documents(
    pages: DataFrame,
    downloads: DataFrame,
    input_dir: str,
    output_dir: str | None = None,
    *,
    request: SearchRequest | None = None,
    portal_url: str = PORTAL_URL,
    prefix: str = DOCUMENT_PREFIX,
    key_prefix: str | None = None,
    object_root: str | None = None,
    keep_running: bool = False,
    every: str = "24 hours",
) -> DataFrame:
    """Run the end-to-end daily load: new tenders from pages, and their files from downloads.

    Cards, detail pages, documents pages and downloads can arrive in any order and arbitrarily late.
    Tenders are loaded as in `stream_load_from_pages`, but as of each card's fetch time, and files
    are stored as in `stream_store_attachments`. Files referenced only by a superseded card, page or
    download are unregistered. If `request` is given, only matching cards are loaded; pass the same
    request on every restart. Returns each inserted tender with a summary of its files and the
    number pending in conversion_queue.
    """
    lake = Lake(pages.sparkSession, input_dir, output_dir)
    storage_location = resolve_storage_location(lake, prefix, key_prefix, object_root)
    request_filter = request and RequestFilter(lake.spark, request, lake.dimensions)

    def process_batch(batch: DataFrame) -> None:
        listings = SEEN_LISTINGS.conform(batch.filter(col("links").isNotNull()))
        batch_downloads = batch.filter(col("download_id").isNotNull())
        updated_numbers, *_ = run_concurrently(
            lake.spark,
            lambda: _load_batch(
                lake, batch, portal_url, col("fetched_at"), request_filter
            ),
            lambda: lake.insert_missing(
                SEEN_LISTINGS, keep_last(listings, ["url"], FETCH_ORDER)
            ),
            lambda: download_stream.record_downloads(lake, batch_downloads),
        )
        numbers = _refresh_links(lake, updated_numbers, listings)
        numbers = numbers.union(
            download_stream.find_numbers_for_downloads(lake, batch_downloads)
        )
        download_stream.sync_files_for_numbers(lake, numbers, storage_location)

    download_stream.retry_failed_writes(lake, storage_location)
    combined_stream = _parse_pages(
        pages, links=extraction.build_link_extractor(portal_url)
    ).unionByName(attachments.with_size_and_hash(downloads), allowMissingColumns=True)
    run_batches(
        combined_stream,
        lake,
        "load_with_documents",
        process_batch,
        every if keep_running else None,
    )

    queue = lake.read_or_empty(CONVERSION_QUEUE)
    queued_counts = queue.groupBy("reg_number").agg(count("*").alias("queued_count"))
    return (
        _read_stream_tenders(lake)
        .select("reg_number", "stage_id", *CARD_KEY)
        .join(
            download_stream.summarize_stored_files(lake).drop("tender_id"),
            "reg_number",
            "left",
        )
        .join(queued_counts, "reg_number", "left")
        .fillna(0, ["file_count", "total_bytes", "queued_count"])
    )


def stream_crawl_health(
    pages: DataFrame,
    input_dir: str,
    output_dir: str | None = None,
    *,
    keep_running: bool = False,
    every: str = "5 minutes",
) -> DataFrame:
    """Update crawl_health with fetches, failures, throttling and volume per hour and page kind.

    State grows by only four rows an hour, so it is never evicted and late rows are always counted.
    """
    lake = Lake(pages.sparkSession, input_dir, output_dir)
    is_successful = extraction.is_successful_fetch()
    status = col("http_status")
    hourly_metrics = pages.groupBy(
        hour_start("fetched_at").alias("window_start"),
        page_kind(col("url")).alias("page_kind"),
    ).agg(
        count("*").alias("fetch_count"),
        count_if(is_successful).alias("good_count"),
        count_if(status.isin(429, 503)).alias("throttled_count"),
        count_if(status.isNull()).alias("timeout_count"),
        F.sum(when(is_successful, octet_length("html")).otherwise(0)).alias(
            "good_bytes"
        ),
    )
    run_streaming_aggregate(
        hourly_metrics, lake, CRAWL_HEALTH, every if keep_running else None
    )
    return lake.read_or_empty(CRAWL_HEALTH)
