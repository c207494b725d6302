"""Expected results for page ingestion jobs, computed with the reference parser and SQL."""

from collections import Counter

from tenderlake.plans.loading_sql import LOAD_SCRAPED_RECORDS
from tenderlake.plans.records_sql import accepted_records
from tenderlake.sources.schemas import LINKS, PAGES, RAW_TENDERS, TENDER_FIELDS
from tests.support import dom, files
from tests.support.tables import pick


def numbered_cards(dataset, cards, id_column):
    """Add each card's page fetch time and a sequential ID ordered by fetch_id and card_pos."""
    fetched_at = {page["fetch_id"]: page["fetched_at"] for page in dataset.rows(PAGES)}
    sorted_cards = sorted(cards, key=lambda card: (card["fetch_id"], card["card_pos"]))
    return [
        {**card, id_column: index, "fetched_at": fetched_at[card["fetch_id"]]}
        for index, card in enumerate(sorted_cards)
    ]


def _selected_records(dataset):
    cards = numbered_cards(dataset, dom.page_records(dataset.rows(PAGES)), "record_id")
    raw_override = (RAW_TENDERS, [card for card in cards if card["has_detail"]])
    return [
        {**cards[row["record_id"]], **row}
        for row in dataset.sql(LOAD_SCRAPED_RECORDS, raw_override)
    ]


def tenders_from_pages(dataset):
    return [
        pick(row, *TENDER_FIELDS, "fetch_id", "card_pos")
        for row in _selected_records(dataset)
    ]


def files_from_pages(dataset, selected_records=None):
    latest_by_url = {
        page["url"]: root
        for page, root in dom.parse_pages(dataset.rows(PAGES), "/documents")
    }
    pages = {
        row["reg_number"]: latest_by_url.get(
            row["detail_url"].replace("common-info", "documents")
        )
        for row in selected_records or _selected_records(dataset)
    }
    links = [
        {**link, "reg_number": reg_number, "link_id": link["link_pos"]}
        for reg_number, root in pages.items()
        if root
        for link in dom.links(root)
    ]
    return files.stored_files(
        files.resolve_downloaded_links(dataset, (LINKS, links)), dict.fromkeys(pages)
    )


def expected_streamed_tenders(dataset):
    """Return each loaded tender with its stage as of the card's fetch time and a file summary."""
    selected_records = _selected_records(dataset)
    stored_files = files_from_pages(dataset)
    cards = numbered_cards(dataset, dom.page_records(dataset.rows(PAGES)), "record_id")
    query = f"SELECT record_id, stage_id FROM {accepted_records(as_of='fetched_at')}"
    stages = {
        row["record_id"]: row["stage_id"]
        for row in dataset.sql(query, (RAW_TENDERS, cards))
    }
    queued_counts = Counter(
        file["reg_number"] for file in files.awaiting_conversion(stored_files)
    )
    empty_summary = {"file_count": 0, "total_bytes": 0, "content_digest": None}
    summaries = {
        row["reg_number"]: pick(row, *empty_summary)
        for row in files.compute_digests(stored_files)
    }
    return [
        pick(row, "reg_number", "fetch_id", "card_pos")
        | {
            "stage_id": stages[row["record_id"]],
            "queued_count": queued_counts[row["reg_number"]],
        }
        | summaries.get(row["reg_number"], empty_summary)
        for row in selected_records
    ]
