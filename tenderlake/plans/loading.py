"""Jobs that load tenders into the catalog.

Each job determines what to write by comparing its input with the current catalog. Jobs are
therefore idempotent: rerunning after a success or a partial failure never loses or duplicates data.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tenderlake.concurrency import run_concurrently
from tenderlake.functions.fields import first_number
from tenderlake.operators import catalog
from tenderlake.operators.assembly import (
    CARD_KEY,
    CARD_ORDER,
    extract_tender_links,
    extract_tender_records,
)
from tenderlake.operators.attachments import deduplicate_links, summarize_files
from tenderlake.operators.cleaning import (
    RECORD_ORDER,
    clean_records,
    split_rejected_records,
)
from tenderlake.operators.extraction import build_link_extractor, extract_from_pages
from tenderlake.operators.keys import keep_first, keep_last
from tenderlake.operators.search import SearchRequest, match_searches
from tenderlake.operators.skew import broadcast_or_salted_join, is_small_table
from tenderlake.plans import conversion, upkeep
from tenderlake.plans.search import validate_searches
from tenderlake.plans.storing import (
    get_numbers_missing_files,
    resolve_storage_location,
    store_links,
)
from tenderlake.sources import name_index
from tenderlake.sources.folders import materialize
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import (
    DOCUMENTS,
    PAGES,
    RAW_TENDERS,
    REJECTED_CARDS,
    REJECTED_RECORDS,
    STORED_FILES,
    TENDER_FIELDS,
    TENDERS,
    Table,
)
from tenderlake.vocabulary import DEFAULT_AS_OF, DOCUMENT_PREFIX, PORTAL_URL

_PAGE_SEARCH = "page_search"


def _clean_feed(lake: Lake, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """Clean the feed and return its accepted and rejected records, without deduplicating."""
    cleaned = clean_records(lake.read_parallel(RAW_TENDERS), lake.dimensions, as_of)
    return split_rejected_records(materialize(cleaned))


def _register_listed_files(lake: Lake, records: DataFrame) -> None:
    """Add a document row per attached file for the tenders loaded from these records."""
    join_keys = ["record_id", "reg_number"]
    # Read the catalog instead of this run's inserts so that a rerun completes an interrupted load.
    loaded = lake.read_for(TENDERS, records).select("tender_id", *join_keys)
    files = catalog.explode_attached_files(
        records.join(loaded, join_keys), "tender_id", "reg_number"
    )
    upkeep.add_documents(lake, files if is_small_table(loaded) else materialize(files))


def insert_new_tenders(
    lake: Lake,
    accepted: DataFrame,
    rejected: DataFrame,
    loaded_by: str,
    order_by: Sequence[str] = RECORD_ORDER,
    quarantine_table: Table = REJECTED_RECORDS,
) -> DataFrame:
    """Insert the first accepted record for each new tender number and quarantine rejected records.

    Also adds document rows for attached files. Returns the inserted tenders, read back from storage.
    """
    new_records = catalog.get_first_new_records(
        accepted, lake.read_for(TENDERS, accepted), order_by
    )
    tender_rows = catalog.build_tender_rows(
        new_records, upkeep.used_tender_ids(lake), loaded_by
    )
    has_files_column = "attached_files" in accepted.columns

    def insert_tenders() -> DataFrame:
        inserted = lake.insert(TENDERS, tender_rows)
        if has_files_column:
            _register_listed_files(lake, accepted)
        name_index.refresh_if_needed(lake)
        return inserted

    return run_concurrently(
        lake.spark,
        insert_tenders,
        lambda: lake.insert_missing(quarantine_table, rejected),
    )[0]


def _clean_cards(
    lake: Lake, as_of: datetime, portal_url: str
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted and rejected cards from the fetched pages, enriched with their details."""
    records = extract_tender_records(lake.read_parallel(PAGES), portal_url)
    return split_rejected_records(
        materialize(clean_records(records, lake.dimensions, as_of))
    )


def _load_pages(lake: Lake, as_of: datetime, portal_url: str) -> DataFrame:
    accepted, rejected = _clean_cards(lake, as_of, portal_url)
    return insert_new_tenders(
        lake, accepted, rejected, "pages", CARD_ORDER, REJECTED_CARDS
    )


def _get_pending_links(lake: Lake, tenders: DataFrame, portal_url: str) -> DataFrame:
    """Return links from the documents pages of the given tenders that are still missing files."""
    pending_tenders = get_numbers_missing_files(lake, tenders)
    pending_tenders = materialize(
        pending_tenders.join(tenders.select("tender_id", "detail_url"), "tender_id")
    )
    page_links = extract_from_pages(
        lake.read_parallel(PAGES), links=build_link_extractor(portal_url)
    )
    return deduplicate_links(
        extract_tender_links(pending_tenders, page_links), "tender_id"
    )


def load_tenders_from_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    portal_url: str = PORTAL_URL,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the main load: parse fetched results and detail pages into new catalog rows.

    Inserts the earliest valid card for each new tender number; existing rows are never updated.
    Invalid cards are written to rejected_cards. Returns the rows inserted by this run.
    """
    inserted = _load_pages(Lake(spark, input_dir, output_dir), as_of, portal_url)
    return inserted.select(*TENDER_FIELDS, *CARD_KEY)


def load_documents_from_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    portal_url: str = PORTAL_URL,
    prefix: str = DOCUMENT_PREFIX,
    key_prefix: str | None = None,
    object_root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the main load, then store and register the new tenders' files.

    Uses the latest fetch of each tender's documents page. Also backfills tenders that an earlier
    run loaded from pages but left without files. Returns the stored files.
    """
    lake = Lake(spark, input_dir, output_dir)
    _load_pages(lake, as_of, portal_url)
    links = _get_pending_links(
        lake, lake.read(TENDERS).dropna(subset="detail_url"), portal_url
    )
    storage_location = resolve_storage_location(lake, prefix, key_prefix, object_root)
    return store_links(lake, links, storage_location).drop("tender_id")


def load_scraped_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Insert new tenders from the scraped feed, with a document row for each attached file.

    Keeps the earliest accepted record per tender number, without merging fields from later ones.
    Returns the rows inserted by this run.
    """
    lake = Lake(spark, input_dir, output_dir)
    accepted, rejected = _clean_feed(lake, as_of)
    inserted = insert_new_tenders(lake, accepted, rejected, "records")
    documents = lake.read_for(DOCUMENTS, inserted)
    document_counts = documents.groupBy("tender_id").agg(
        count("*").alias("document_count")
    )
    with_counts = inserted.join(document_counts, "tender_id", "left").fillna(
        0, "document_count"
    )
    return with_counts.select(*TENDER_FIELDS, "record_id", "document_count")


def search_and_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    request: SearchRequest | None = None,
    searches: DataFrame | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the on-demand load: insert tenders from the scraped feed that match a search.

    Runs a single `request`, a DataFrame of `searches`, or all saved searches by default. Invalid
    searches are reported and match nothing. Adds a document row for each file attached to a new
    tender's record. Returns the rows inserted by this run, each with its count of matching searches.
    """
    lake = Lake(spark, input_dir, output_dir)
    validated_searches = validate_searches(
        lake, request.to_frame(spark) if request else searches
    )
    accepted, rejected = _clean_feed(lake, as_of)
    records = accepted.dropDuplicates(["record_id"])
    hits = match_searches(
        records, validated_searches, lake.dimensions, as_of, row_id="record_id"
    )
    match_counts = hits.groupBy("reg_number", *RECORD_ORDER).agg(
        count("*").alias("search_count"), F.min("search_id").alias("first_search_id")
    )
    earliest_matches = keep_first(match_counts, ["reg_number"], RECORD_ORDER).drop(
        "reg_number", "fetched_at"
    )
    earliest_matches = materialize(earliest_matches)
    matched_records = records.join(earliest_matches, "record_id", "left_semi")
    inserted = insert_new_tenders(lake, matched_records, rejected, "search")
    return inserted.join(earliest_matches, "record_id").select(
        "reg_number",
        "record_id",
        "tender_name",
        "price",
        "stage_id",
        "search_count",
        "first_search_id",
    )


def search_load_with_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    request: SearchRequest | None = None,
    searches: DataFrame | None = None,
    portal_url: str = PORTAL_URL,
    prefix: str = DOCUMENT_PREFIX,
    key_prefix: str | None = None,
    object_root: str | None = None,
    converter: conversion.Converter | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the end-to-end on-demand load: search fetched pages and load matches with their files.

    Accepts searches as in `search_and_load`. The method and product code filters are ignored because
    pages lack those fields. Inserts the earliest matching card for each new tender number, stores
    its files as in `load_documents_from_pages`, and converts its .doc files. Failures are recorded
    in invalid_searches, rejected_cards or attachment_problems.

    Returns the tenders this job inserted for these searches, in this run or an earlier one, each
    with its count of matching searches, file summary and count of converted files.
    """
    lake = Lake(spark, input_dir, output_dir)
    validated_searches = validate_searches(
        lake, request.to_frame(spark) if request else searches
    )
    accepted, rejected = _clean_cards(lake, as_of, portal_url)
    join_keys = ["reg_number", *CARD_KEY]
    hits = match_searches(
        accepted, validated_searches, lake.dimensions, as_of, row_id="fetch_id"
    )
    match_counts = materialize(
        hits.groupBy(join_keys).agg(count("*").alias("search_count"))
    )
    matched_cards = accepted.join(match_counts, join_keys, "left_semi")
    insert_new_tenders(
        lake, matched_cards, rejected, _PAGE_SEARCH, CARD_ORDER, REJECTED_CARDS
    )

    loaded_by_search = lake.read_for(TENDERS, match_counts).filter(
        col("loaded_by") == _PAGE_SEARCH
    )
    tenders = materialize(loaded_by_search.join(match_counts, join_keys))
    storage_location = resolve_storage_location(lake, prefix, key_prefix, object_root)
    store_links(
        lake,
        _get_pending_links(lake, tenders, portal_url),
        storage_location,
        keep_hashes=True,
    )
    conversion.process_conversion_queue(lake, storage_location, converter, tenders)

    stored_files = lake.read_for(STORED_FILES, tenders).join(
        tenders, "tender_id", "left_semi"
    )
    summary_columns = [
        "search_count",
        "file_count",
        "total_bytes",
        "content_digest",
        "converted_count",
    ]
    return (
        tenders.join(summarize_files(stored_files), ["reg_number", "tender_id"], "left")
        .join(conversion.count_converted_files(lake, tenders), "tender_id", "left")
        .fillna(0, ["file_count", "total_bytes", "converted_count"])
        .select("reg_number", "tender_name", "stage_id", *CARD_KEY, *summary_columns)
    )


def _merge_duplicate_tenders(lake: Lake, existing: DataFrame) -> DataFrame:
    """Keep the lowest tender_id per tender number and merge its duplicates' documents into it."""
    canonical_id = when(count("*") > 1, F.min("tender_id")).alias("heir")
    canonical_ids = materialize(
        existing.groupBy("reg_number").agg(canonical_id).dropna()
    )
    duplicates = broadcast_or_salted_join(
        existing, canonical_ids, ["reg_number"], spread_by=["tender_id"]
    )
    duplicates = materialize(
        duplicates.filter("tender_id != heir").select("tender_id", "heir")
    )
    if lake.exists(DOCUMENTS) and not duplicates.isEmpty():
        documents = lake.read(DOCUMENTS)
        documents_to_merge = broadcast_or_salted_join(
            documents, duplicates, ["tender_id"], spread_by=["title"]
        )
        lake.merge(DOCUMENTS, documents_to_merge.withColumn("tender_id", col("heir")))
    return existing.join(duplicates, "tender_id", "left_anti")


def upsert_amended_tenders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert the latest scraped record per tender number and return each number's merge action.

    A record newer than the existing row updates its name, price and closing date, but never clears
    them; new numbers are inserted. Duplicate catalog rows are removed after merging their documents
    into the row with the lowest tender_id. Rejected records are quarantined.
    """
    lake = Lake(spark, input_dir, output_dir)
    existing = lake.read_or_empty(TENDERS)
    accepted, rejected = _clean_feed(lake, as_of)
    deduplicated, _ = run_concurrently(
        spark,
        lambda: _merge_duplicate_tenders(lake, existing),
        lambda: lake.insert_missing(REJECTED_RECORDS, rejected),
    )
    latest = keep_last(accepted.drop("attached_files"), ["reg_number"], RECORD_ORDER)
    latest = materialize(
        latest.join(catalog.get_stored_numbers(existing), "reg_number", "left")
    )
    is_new = col("tender_id").isNull()
    inserts = catalog.build_tender_rows(
        latest.filter(is_new), upkeep.used_tender_ids(lake), "upsert"
    )
    amended = catalog.apply_amendments(deduplicated, latest.filter(~is_new))
    merged = lake.replace(TENDERS, amended.union(TENDERS.conform(inserts)))
    name_index.refresh_if_needed(lake)

    before_merge = existing.select("tender_id", struct("updated_at").alias("before"))
    merge_action = (
        when(col("before").isNull(), "inserted")
        .when(col("updated_at").eqNullSafe(col("before.updated_at")), "unchanged")
        .otherwise("updated")
    )
    return merged.join(before_merge, "tender_id", "left").select(
        "reg_number",
        merge_action.alias("merge_action"),
        *catalog.AMENDABLE_COLUMNS,
        "updated_at",
    )


def register_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = DOCUMENT_PREFIX,
) -> DataFrame:
    """Backfill document rows for existing tenders from scraped records and return the new rows."""
    lake = Lake(spark, input_dir, output_dir)
    tenders = lake.read(TENDERS)
    documents = lake.read_or_empty(DOCUMENTS)
    join_keys = ["reg_number", "title"]
    attached_files = catalog.explode_attached_files(
        lake.read_parallel(RAW_TENDERS), first_number("reg_number").alias("reg_number")
    )
    registered = (
        catalog.join_documents_to_tenders(documents, tenders)
        .select(join_keys)
        .distinct()
    )
    missing = materialize(
        attached_files.dropna().join(registered, join_keys, "left_anti")
    )
    files = catalog.join_by_number(missing, catalog.get_stored_numbers(tenders))
    inserted = lake.insert(
        DOCUMENTS, catalog.build_document_rows(files, documents, prefix)
    )
    return inserted.select("tender_id", "title", "doc_path")
