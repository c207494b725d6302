"""Tests for loads that search pages, then store and convert the matching tenders' attachments."""

from collections import Counter
from datetime import date

from tenderlake.operators.search import SearchRequest
from tenderlake.plans import loading, loading_sql
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import (
    ATTACHMENT_PROBLEMS,
    DOCUMENTS,
    DOWNLOADS,
    PAGES,
    RAW_TENDERS,
    SEARCHES,
    TENDERS,
)
from tenderlake.streaming.pages import stream_load_with_documents
from tenderlake.vocabulary import BIDDING
from tests.support import dom, files, loads
from tests.support.awkward import DIMENSIONS, REVIEW
from tests.support.crawl import CARD_TEMPLATE, detail, make_feeds, fetch
from tests.support.tables import Dataset, assert_same_rows, pick, stopped_before


def expected_search_load(dataset):
    """Return the job's expected output rows, its stored files, and the .doc files among them."""
    cards = loads.numbered_cards(
        dataset, dom.page_records(dataset.rows(PAGES)), "record_id"
    )
    raw_table = RAW_TENDERS, [card for card in cards if card["has_detail"]]
    searches = [
        row | {"method_families": None, "it_only": None}
        for row in dataset.rows(SEARCHES)
    ]
    matches = dataset.sql(loading_sql.SEARCH_AND_LOAD, raw_table, (SEARCHES, searches))
    matched_cards = [cards[row["record_id"]] | row for row in matches]
    stored_files = loads.files_from_pages(dataset, matched_cards)
    doc_files = files.awaiting_conversion(stored_files)
    converted_counts = Counter(
        doc["reg_number"] for doc in doc_files if doc["payload"].startswith(b"{\\rtf")
    )
    empty_summary = {"file_count": 0, "total_bytes": 0, "content_digest": None}
    summaries = {
        row["reg_number"]: pick(row, *empty_summary)
        for row in files.compute_digests(stored_files)
    }
    rows = [
        pick(
            row,
            "reg_number",
            "tender_name",
            "stage_id",
            "fetch_id",
            "card_pos",
            "search_count",
        )
        | summaries.get(row["reg_number"], empty_summary)
        | {"converted_count": converted_counts[row["reg_number"]]}
        for row in matched_cards
    ]
    return rows, stored_files, doc_files


def assert_loaded(spark, dataset, output_dir):
    expected, stored_files, doc_files = expected_search_load(dataset)
    assert_same_rows(
        loading.search_load_with_documents(spark, dataset.path, output_dir), expected
    )
    lake = Lake(spark, output_dir)
    converted_count = sum(row["converted_count"] for row in expected)
    written_paths = [
        str(path.relative_to(output_dir)) for path in output_dir.glob("docs/*/*")
    ]
    assert len(written_paths) == len(stored_files) + converted_count
    existing_paths = [row["doc_path"] for row in dataset.rows(DOCUMENTS)]
    assert sorted(row.doc_path for row in lake.read(DOCUMENTS).collect()) == sorted(
        existing_paths + written_paths
    )
    assert lake.read(TENDERS).count() == len(dataset.rows(TENDERS)) + len(expected)
    failures_df = lake.read(ATTACHMENT_PROBLEMS).filter("problem = 'failed_conversion'")
    assert failures_df.count() == len(doc_files) - converted_count
    return converted_count


def test_loads_matches_for_all_saved_searches(spark, awkward, tmp_path):
    assert_loaded(spark, awkward, tmp_path)


def test_recovers_from_interruption_between_storage_and_conversion(
    spark, sample, tmp_path
):
    with stopped_before(DOCUMENTS, "insert", after=1):
        loading.search_load_with_documents(spark, sample.path, tmp_path)
    assert assert_loaded(spark, sample, tmp_path) > 0


def test_streaming_load_inserts_only_cards_matching_request(spark, tmp_path):
    data_dir = Dataset.write(tmp_path, DIMENSIONS).path
    page_feed, download_feed = make_feeds(spark, tmp_path, PAGES, DOWNLOADS)
    cards_html = (
        CARD_TEMPLATE.format(BIDDING)
        + CARD_TEMPLATE.format(REVIEW)
        + CARD_TEMPLATE.format(BIDDING).replace("№ 1", "№ 2")
    )
    page_stream = page_feed.deliver(
        [detail(1, "Аукцион"), fetch(2, "/results.html", cards_html)]
    )
    request = SearchRequest(
        stage_names=[REVIEW], placed_from=date(2024, 1, 1), it_only=True
    )
    inserted_df = stream_load_with_documents(
        page_stream, download_feed.stream, data_dir, request=request
    )
    assert inserted_df.select("reg_number", "stage_id", "card_pos").collect() == [
        ("1", 5, 2)
    ]
