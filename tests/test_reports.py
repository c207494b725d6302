"""Tests for the market and stage reports on a small dataset with hand-computed results."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from tenderlake.plans import market, search, stages
from tenderlake.sources.schemas import OBSERVATIONS, SEARCHES, TENDERS
from tests.support.awkward import AUCTION, DIMENSIONS
from tests.support.tables import Dataset, records

# Fields: ID, reg number, name, price, placement and closing day in March, law, stage, platform.
# Reg number 1 is duplicated, and reg number 2 republishes that cancelled tender.
CATALOGUE = [
    (1, "1", "Сайт школы", 100, 26, 27, 1, 3, "https://www.a.example/x"),
    (2, "1", "Сайт школы", 900, 26, 27, 1, 3, "b.example"),
    (3, "2", "сайт  ШКОЛЫ", 150, 29, 31, 1, 1, "A.example"),
    (4, "3", "Бумага", 250, 27, 29, 2, 2, "b.example"),
    (5, "4", "Сайты", None, 30, 28, None, 1, None),
]
# Fields: reg number, day in March, hour, stage.
POLLS = [
    ("1", 26, 0, "Подача заявок"),
    ("1", 27, 0, "Подача заявок"),
    ("1", 28, 0, "Работа комиссии"),
    ("1", 28, 6, "Неизвестная"),
    ("1", 28, 12, "Определение поставщика отменено"),
    ("1", 29, 0, "Закупка отменена"),
    ("3", 27, 0, "Подача заявок"),
    ("3", 27, 8, "Работа комиссии"),
]


def march(day, hour=0):
    return datetime(2024, 3, day, hour, tzinfo=timezone.utc)


def make_tender(
    tender_id, reg_number, name, price, placement_day, end_day, law_id, stage_id, url
):
    return {
        **{
            "tender_id": tender_id,
            "reg_number": reg_number,
            "tender_name": name,
            "customer_name": "Школа",
        },
        **{
            "placement_date": date(2024, 3, placement_day),
            "end_date": date(2024, 3, end_day),
        },
        **{"law_id": law_id, "stage_id": stage_id, "method_id": 1, "platform_url": url},
        "price": price and Decimal(price),
    }


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a job and collects the given columns as sorted tuples."""
    observations = [
        {
            "observation_id": index,
            "reg_number": number,
            "fetched_at": march(*time),
            "stage": stage,
        }
        for index, (number, *time, stage) in enumerate(POLLS)
    ]
    tables = [
        (TENDERS, [make_tender(*row) for row in CATALOGUE]),
        (OBSERVATIONS, observations + observations[:1]),
        (
            SEARCHES,
            [
                {
                    "search_id": 1,
                    "search_text": "сайты",
                    "placed_from": date(2024, 3, 27),
                }
            ],
        ),
    ]
    data_dir = Dataset.write(
        tmp_path_factory.mktemp("by-hand"), DIMENSIONS + tables
    ).path

    def run_report(job, columns):
        report_df = (
            job(spark, data_dir).select(columns.split()).orderBy(columns.split())
        )
        return [tuple(row.values()) for row in records(report_df)]

    return run_report


def test_open_tenders_per_day(report):
    columns = "calendar_day open_count placed_count closing_count open_value"
    assert [
        (day.day, *rest) for day, *rest in report(market.open_tenders_per_day, columns)
    ] == [
        (26, 2, 2, 0, 1_000),
        (27, 3, 1, 2, 1_250),
        (28, 1, 0, 0, 250),
        (29, 2, 1, 1, 400),
        (30, 1, 0, 0, 150),
        (31, 1, 0, 1, 150),
    ]


def test_market_rollup_totals_are_consistent_across_levels(report):
    columns = (
        "placement_month law method_family tender_count cancelled_count total_price"
    )
    assert report(market.market_rollup, columns) == [
        ("2024-03", "223-ФЗ", "all", 1, 0, 250),
        ("2024-03", "223-ФЗ", AUCTION, 1, 0, 250),
        ("2024-03", "44-ФЗ", "all", 2, 1, 250),
        ("2024-03", "44-ФЗ", AUCTION, 2, 1, 250),
        ("2024-03", "all", "all", 4, 1, 500),
        ("2024-03", "unknown", "all", 1, 0, 0),
        ("2024-03", "unknown", AUCTION, 1, 0, 0),
        ("all", "all", "all", 4, 1, 500),
    ]


def test_platforms_of_equal_value_share_a_rank(report):
    actual = report(
        market.platform_shares, "platform_host tender_count value_share value_rank"
    )
    assert actual == [
        ("a.example", 2, 0.5, 1),
        ("b.example", 1, 0.5, 1),
        ("unknown", 1, 0.0, 3),
    ]


def test_republished_cancelled_tender_forms_retender_chain(report):
    columns = (
        "tender_id first_tender_id attempt_no chain_length days_since_first price_ratio"
    )
    assert report(market.retender_chains, columns) == [
        (1, 1, 1, 2, 0, 1.0),
        (3, 1, 2, 2, 3, 1.5),
    ]


def test_duplicates_aliases_and_unknown_stages_do_not_split_periods(report):
    columns = "reg_number period_no stage_id valid_from valid_to observation_count"
    assert report(stages.stage_history, columns) == [
        ("1", 1, 1, march(26), march(28), 2),
        ("1", 2, 5, march(28), march(28, 12), 1),
        ("1", 3, 3, march(28, 12), None, 2),
        ("3", 1, 1, march(27), march(27, 8), 1),
        ("3", 2, 5, march(27, 8), None, 1),
    ]


def test_stage_duration_percentiles_are_interpolated(report):
    columns = "from_stage_id to_stage_id move_count median_hours p90_hours"
    assert report(stages.stage_transitions, columns) == [
        (1, 5, 2, 28, 44),
        (5, 3, 1, 12, 12),
    ]


def test_observation_exactly_at_bid_close_counts_as_after_close(report):
    columns = "tender_id known_stage_id known_at outcome_stage_id hours_to_outcome"
    assert report(stages.stage_at_bid_close, columns) == [
        (1, 1, march(27), 3, 12),
        (2, 1, march(27), 3, 12),
        (4, 5, march(27, 8), None, None),
    ]


def test_every_facet_accounts_for_all_hits(report):
    assert report(search.search_facets, "facet facet_value hit_count max_price") == [
        ("law", "44-ФЗ", 1, 150),
        ("law", "unknown", 1, None),
        ("method_family", AUCTION, 2, 150),
        ("month", "2024-03", 2, 150),
        ("stage", "Подача заявок", 2, 150),
    ]
