"""Factories for the pages, polls and records of a synthetic tender, and for their input feeds."""

from datetime import timedelta

from tenderlake.sources.schemas import OBSERVATIONS, PAGES
from tenderlake.vocabulary import BIDDING, DEFAULT_AS_OF
from tests.support.awkward import AUCTION
from tests.support.tables import Feed

# A synthetic search results page with one card.
CARD_TEMPLATE = """<div class="search-registry-entry-block box-shadow-search-input">
    <div class="registry-entry__header-top__title">223-ФЗ</div>
    <div class="registry-entry__header-mid__number"><a href="/common-info">№ 1</a></div>
    <div class="registry-entry__header-mid__title">{}</div>
    <div>Размещено</div><div>20.03.2024</div>
    <div>Окончание подачи заявок</div><div>10.04.2024</div></div>"""


def make_feeds(spark, base_dir, *tables):
    return [Feed(spark, table, base_dir / f"new {table.name}") for table in tables]


def make_poll(reg_number, day_offset, stage, law="44-ФЗ"):
    fetched_at = DEFAULT_AS_OF + timedelta(days=day_offset)
    values = (
        100 * reg_number + day_offset,
        fetched_at,
        str(reg_number),
        law,
        "20.03.2024",
        stage,
    )
    return dict(zip(OBSERVATIONS.columns, values))


def fetch(fetch_id, path, html):
    fetched_at = DEFAULT_AS_OF + timedelta(hours=fetch_id)
    url = f"https://portal.example{path}"
    return dict(zip(PAGES.columns, (fetch_id, fetched_at, url, 200, html)))


def detail(fetch_id, method):
    header = f'<div class="registry-entry__header-top__title">223-ФЗ {method}</div>'
    return fetch(fetch_id, "/common-info", header)


def make_scraped_record(reg_number, name):
    fields = {
        "law": "44-ФЗ",
        "stage": BIDDING,
        "method_name": AUCTION,
        "description": name,
    }
    dates = {
        "fetched_at": DEFAULT_AS_OF,
        "date_placed": "20.03.2024",
        "date_end": "10.04.2024",
    }
    return (
        {"record_id": 1, "reg_number": reg_number, "attached_files": [["a.pdf"]]}
        | fields
        | dates
    )
