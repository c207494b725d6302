"""Check record, file, search and customer reports against hand-computed results on synthetic data."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from tenderlake.plans import attachments, market, search, stages
from tenderlake.plans import records as record_jobs
from tenderlake.sources.schemas import (
    DOCUMENTS,
    DOWNLOADS,
    LINKS,
    OBSERVATIONS,
    RAW_TENDERS,
    SEARCHES,
    TENDERS,
)
from tenderlake.vocabulary import BIDDING
from tests.support.awkward import AUCTION, CONTEST, DIMENSIONS
from tests.support.tables import Dataset, records
from tests.test_reports import march


def listed(table, columns, *rows, **defaults):
    """Build a (table, rows) pair with sequential keys from 1 and `defaults` applied to each row."""
    row_dicts = (dict(zip(columns.split(), row)) for row in rows)
    return table, [
        {table.key[0]: key} | defaults | row for key, row in enumerate(row_dicts, 1)
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on the given tables and returns sorted row tuples."""

    def run_job(job, *tables, **options):
        result_df = job(
            spark, Dataset.write(tmp_path, [*DIMENSIONS, *tables]).path, **options
        )
        return sorted(tuple(row.values()) for row in records(result_df))

    return run_job


SCRAPED_RECORDS = listed(
    RAW_TENDERS,
    "reg_number fetched_at price date_end stage law",
    ("№ 1", march(1, 9), "100,00 ₽", "10.03.2024", BIDDING, "44-ФЗ"),
    ("1", march(1, 10), "по запросу", "10.3.2024", BIDDING, "44-ФЗ"),
    ("1 (ред. 2)", march(2), "1 50", None, " Пауза", "44-ФЗ"),
    ("2", march(2, 1), "7", None, "Пауза", "44-ФЗ"),
    ("б/н", march(2, 2), "8", None, "Пауза", "94-ФЗ"),
    ("1", march(2, 3), "150", "12.03.2024", BIDDING, "44-ФЗ"),
    method_name=AUCTION,
)


def test_unmapped_labels(run):
    assert run(record_jobs.unmapped_labels, SCRAPED_RECORDS) == [
        ("law", "94-ФЗ", 1, 0, march(2, 2), march(2, 2)),
        ("stage", "Пауза", 3, 2, march(2), march(2, 2)),
    ]


def test_load_funnel(run):
    with_duplicate = RAW_TENDERS, SCRAPED_RECORDS[1] + SCRAPED_RECORDS[1][:1]
    assert run(
        record_jobs.load_funnel_by_day,
        with_duplicate,
        listed(TENDERS, "reg_number", "2"),
    ) == [
        (date(2024, 3, 1), "bad_price", 1, 1, 0.5),
        (date(2024, 3, 1), "inserted", 1, 2, 0.5),
        (date(2024, 3, 2), "already_stored", 1, 1, 0.25),
        (date(2024, 3, 2), "repeat", 2, 2, 0.5),
        (date(2024, 3, 2), "unsupported_law", 1, 1, 0.25),
    ]


def test_amendments_skip_unparseable_values(run):
    end_date = date(2024, 3, 10)
    assert run(record_jobs.tender_amendments, SCRAPED_RECORDS) == [
        (3, "1", march(2), 100, 150, end_date, None, True, False),
        (6, "1", march(2, 3), 150, 150, end_date, date(2024, 3, 12), False, True),
    ]


FILES = (
    listed(
        LINKS,
        "reg_number link_pos title url",
        ("№ 1", 1, "d/ТЗ №1 (ред).DOC", "old"),
        ("1", 2, "b.zip", "broken"),
        ("1", 3, " d/ТЗ №1 (ред).DOC\r\n", "form"),
        ("2", 5, "copy", "mirror"),
        ("2", 6, "b.zip", "broken"),
        ("2", 7, "c.pdf", "new"),
        ("б/н", 1, "lost", "form"),
    ),
    listed(
        DOWNLOADS,
        "url fetched_at http_status payload",
        ("form", march(2), 200, b"form"),
        ("form", march(1), 200, b"draft"),
        ("form", march(3), 503, b"busy"),
        ("mirror", march(1), 200, b"form"),
        ("broken", march(1), 200, None),
        ("broken", march(4), None, None),
    ),
    listed(TENDERS, "reg_number", "1", "1"),
    listed(
        DOCUMENTS,
        "tender_id title doc_path",
        (1, "ТЗ_1_ред.DOC", "first"),
        (2, "ТЗ_1_ред.DOC", "second"),
        (1, "x.doc", "docs/1/x.doc"),
        (2, "x.docx", "docs/1/x.docx"),
        (9, "orphan.doc", "nowhere"),
        (1, "x.doc", "docs/1/x.doc"),
    ),
)
TITLE = "d/ТЗ №1 (ред).DOC"
NAME = "ТЗ_1_ред.DOC"
FORM = hashlib.sha256(b"form").hexdigest()
FILE_REPORTS = {
    attachments.dedupe_attachment_links: [
        ("1", "b.zip", "broken", 2, 1),
        ("1", TITLE, "form", 1, 2),
        ("2", "b.zip", "broken", 2, 1),
        ("2", "c.pdf", "new", 3, 1),
        ("2", "copy", "mirror", 1, 1),
    ],
    attachments.pending_downloads: [
        ("2", "b.zip", "broken", "failed", 2, march(4)),
        ("2", "c.pdf", "new", "never_tried", 0, None),
        ("2", "copy", "mirror", "ready", 1, march(1)),
    ],
    attachments.route_attachments: [
        ("1", TITLE, 1, 1, NAME, "doc", "doc", 4, FORM),
        ("2", "copy", 1, 4, "copy", "copy", "plain", 4, FORM),
    ],
    attachments.duplicate_payloads: [(FORM, 4, 2, 2, "1", 4)],
    attachments.docx_backlog: [("1", NAME, f"{NAME}x", "first", f"docs/1/{NAME}x")],
    attachments.reconcile_documents: [("1", 2, 3, 1, 2, "b.zip")],
}


@pytest.mark.parametrize("job", FILE_REPORTS)
def test_file_reports(run, job):
    assert run(job, *FILES) == FILE_REPORTS[job]


CATALOGUE = listed(
    TENDERS,
    "reg_number tender_name okpd2_codes method_code stage_id end_date price updated_at",
    (
        "1",
        "Разработка сайтов",
        ["62.01"],
        "MIX",
        1,
        date(2024, 3, 31),
        Decimal(10),
        march(1),
    ),
    ("1", "Веб-сайт", ["17.12"], None, 5, date(2024, 3, 30), Decimal(20), march(2)),
    ("2", "Мобильных приложений", None, "?", 3, date(2024, 3, 1), Decimal(0), None),
    (
        "3",
        "Инсайт",
        [None, "62.02.3"],
        None,
        2,
        date(2024, 4, 1),
        Decimal(40),
        march(2),
    ),
    law_id=1,
    method_id=1,
    placement_date=date(2024, 3, 5),
    customer_name="МБУ «Ёлка»",
    platform_name=" Площадка ",
)
REQUESTS = listed(
    SEARCHES,
    "search_text method_families it_only law_names stage_names",
    ("САЙТЫ", [CONTEST], None, None, None),
    (" 2 ", [""], True, ["1-ФЗ", "44-ФЗ"], ["Пауза"]),
    ("?", [AUCTION], False, [], ["", None]),
    placed_from=date(2024, 1, 1),
)
POLLS = listed(
    OBSERVATIONS,
    "reg_number fetched_at stage",
    ("№ 1", march(30, 6), BIDDING),
    ("1", march(30, 6), "Определение поставщика завершено"),
    ("1", march(29), BIDDING),
    ("1", march(30, 22), "Пауза"),
)
CATALOGUE_REPORTS = {
    search.invalid_searches: [(2, "law", "1-ФЗ"), (2, "stage", "Пауза")],
    search.search_by_keywords: [(1, 1, False), (1, 2, False), (2, 3, True)],
    search.search_by_method_and_category: [(1, 1, 4, 1), (2, 4, 2, 2), (3, 3, 4, 3)],
    search.standing_search_coverage: [
        ("any", 3, 2, 1, 2, 0.5, 0.5),
        ("мобильное приложение", 1, 0, 0, 1, None, 0.0),
        ("разработка сайта", 1, 1, 1, 0, 1.0, 0.5),
        ("сайт", 2, 2, 1, 1, 0.5, 0.5),
    ],
    stages.refresh_candidates: [
        (1, "1", 1, "44-ФЗ", 1, date(2024, 3, 5), "05.03.2024"),
        (2, "1", 1, "44-ФЗ", 5, date(2024, 3, 5), "05.03.2024"),
    ],
    stages.latest_stage_observation: [("1", 2, 2, march(29), march(30, 6), 3)],
    stages.refresh_lag: [
        (1, 0, None, 12.0, 12.0, False),
        (2, 2, march(30, 22), 16.0, 14.0, True),
    ],
    market.customer_profiles: [
        ("мбу елка", 3, 50, 2, 50, date(2024, 3, 5), date(2024, 3, 5), 0.5, "площадка")
    ],
}


@pytest.mark.parametrize("job", CATALOGUE_REPORTS)
def test_catalogue_reports(run, job):
    assert run(job, CATALOGUE, REQUESTS, POLLS, FILES[-1]) == CATALOGUE_REPORTS[job]


def test_search_counts_all_matches_before_pagination(run):
    assert run(search.search_first_page, CATALOGUE, REQUESTS, page_size=2) == [
        (1, 1, 1, "1", march(1), 1),
        (3, 1, 2, "1", march(2), 3),
        (3, 2, 4, "3", march(2), 3),
    ]


def test_suggested_keywords(run):
    rows = [("Хостинг для базы, хостинг", ["62.09"])] * 5 + [
        ("Сайт портала", ["62.01"])
    ] * 5
    rows += [("Хостинг базы", ["17"]), ("Ремонт базы", ["43"]), ("Хостинг", None)]
    tenders = listed(TENDERS, "tender_name okpd2_codes", *rows)
    assert run(search.suggest_search_keywords, tenders) == [(1, "хостинг", 6, 5, 5 / 6)]


def test_it_demand_includes_empty_weeks(run):
    tenders = listed(
        TENDERS,
        "reg_number placement_date price",
        ("1", date(2024, 3, 10), Decimal(5)),
        ("1", date(2024, 1, 1), Decimal(9)),
        ("2", date(2024, 3, 18), None),
        okpd2_codes=["62.01.1", "62.01.2"],
    )
    assert run(market.it_demand_by_week, tenders) == [
        ("62.01", date(2024, 3, 4), 1, 5, 1.0, None),
        ("62.01", date(2024, 3, 11), 0, 0, 0.5, None),
        ("62.01", date(2024, 3, 18), 1, 0, 2 / 3, None),
    ]


def test_price_outliers_differ_from_median_by_more_than_20x(run):
    prices = [(Decimal(price),) for price in (4, 5, 2_000, 2_500, 0, *[100] * 16)]
    tenders = listed(TENDERS, "price", *prices, okpd2_codes=[None, "17.12.1"])
    assert run(market.price_outliers, tenders) == [
        (1, "17.12", 4, 20, 100.0, 0.04),
        (4, "17.12", 2_500, 20, 100.0, 25.0),
    ]
