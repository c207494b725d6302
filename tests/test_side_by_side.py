"""Loads and refreshes write to the same tenders table without losing each other's updates."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import (
    DOCUMENTS,
    DOWNLOADS,
    OBSERVATIONS,
    PAGES,
    RAW_TENDERS,
    TENDERS,
)
from tenderlake.streaming import observations, pages, service, streams_sql
from tenderlake.vocabulary import BIDDING, COMPLETED
from tests.support.awkward import DIMENSIONS, REVIEW
from tests.support.crawl import (
    CARD_TEMPLATE,
    detail,
    make_feeds,
    fetch,
    make_poll,
    make_scraped_record,
)
from tests.support.tables import Dataset, Feed, assert_same_rows, stopped_before


def test_handles_early_polls_and_crash_before_document_insert(spark, sample, tmp_path):
    scrape_feed, poll_feed = make_feeds(spark, tmp_path, RAW_TENDERS, OBSERVATIONS)
    rows = sorted(sample.rows(RAW_TENDERS), key=lambda row: row["record_id"])
    poll_rows = sample.rows(OBSERVATIONS)
    midpoint = len(rows) // 2
    observations.stream_due_stage_refresh(
        poll_feed.deliver(poll_rows[::2]), sample.path, tmp_path
    )

    def run_service(*batches):
        streams = scrape_feed.deliver(*batches), poll_feed.stream
        return service.stream_load_and_refresh(*streams, sample.path, tmp_path)

    poll_feed.deliver(poll_rows[1::2])
    with stopped_before(DOCUMENTS, "insert"):
        run_service(rows[:midpoint])
    expected = sample.sql(streams_sql.STREAM_LOAD_AND_REFRESH)
    assert any(row["record_id"] and row["observation_id"] for row in expected)
    assert_same_rows(run_service(rows), expected)


def test_running_service_refreshes_new_tender_without_new_poll(spark, tmp_path):
    data_dir = Dataset.write(tmp_path, DIMENSIONS).path
    deadline = time.monotonic() + 400
    scrape_feed, poll_feed = make_feeds(spark, tmp_path, RAW_TENDERS, OBSERVATIONS)
    args = (
        scrape_feed.stream,
        poll_feed.deliver([make_poll(1, 20, COMPLETED)]),
        data_dir,
        data_dir,
    )
    options = {
        "keep_running": True,
        "load_every": "1 second",
        "refresh_every": "1 second",
    }

    def wait_for_path(pattern):
        while not list(tmp_path.glob(pattern)):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(service.stream_load_and_refresh, *args, **options)
        try:
            wait_for_path("checkpoints/*/commits/0")
            scrape_feed.deliver([make_scraped_record("1", "Разработка сайта")])
            wait_for_path("followed_parts/*/_SUCCESS")
            assert Lake(spark, data_dir).read(TENDERS).select("stage_id").collect() == [
                (2,)
            ]
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().select("document_count", "observation_id").collect() == [
        (1, 120)
    ]


def test_earlier_polls_apply_to_tenders_added_to_input(spark, tmp_path):
    def make_tender(tender_id, reg_number):
        dates = {"placement_date": date(2024, 3, 20), "end_date": date(2024, 4, 10)}
        return {
            "tender_id": tender_id,
            "reg_number": reg_number,
            "law_id": 1,
            "stage_id": 1,
            **dates,
        }

    feed = Feed(spark, OBSERVATIONS, tmp_path / "feed")
    output_dir = tmp_path / "out"
    feed.deliver(
        [
            make_poll(1, 10, REVIEW),
            make_poll(2, 11, COMPLETED),
            make_poll(3, 12, REVIEW),
        ]
    )

    def run_refresh(*tenders):
        input_dir = Dataset.write(
            tmp_path / "in", [*DIMENSIONS, (TENDERS, tenders)]
        ).path
        observations.stream_due_stage_refresh(feed.stream, input_dir, output_dir)

    run_refresh(make_tender(1, "1"))
    Lake(spark, output_dir, output_dir).insert(
        TENDERS, spark.createDataFrame([make_tender(3, "3")])
    )
    run_refresh(make_tender(1, "1"), make_tender(2, "1"), make_tender(3, "2"))
    rows = sorted(Lake(spark, output_dir).read(TENDERS).collect())
    assert len({row.tender_id for row in rows}) == 4
    assert [(row.reg_number, row.stage_id) for row in rows] == list(
        zip("1132", [5, 5, 5, 2])
    )


@pytest.mark.parametrize("with_documents", [False, True])
def test_reload_from_pages_preserves_refreshed_stage(spark, tmp_path, with_documents):
    data_dir = Dataset.write(tmp_path, DIMENSIONS).path
    lake = Lake(spark, tmp_path)
    page_feed, download_feed, poll_feed = make_feeds(
        spark, tmp_path, PAGES, DOWNLOADS, OBSERVATIONS
    )

    def load(*batch):
        if with_documents:
            pages.stream_load_with_documents(
                page_feed.deliver(batch), download_feed.stream, data_dir, data_dir
            )
        else:
            pages.stream_load_from_pages(page_feed.deliver(batch), data_dir, data_dir)
        [row] = lake.read(TENDERS).collect()
        rows_written = lake.scan(TENDERS, lake.parts(TENDERS)).count()
        return row.method_id, row.stage_id, row.stage_observation_id, rows_written

    assert load(
        detail(1, "Аукцион"), fetch(2, "/results.html", CARD_TEMPLATE.format(BIDDING))
    )[:2] == (1, 1)
    poll_stream = poll_feed.deliver([make_poll(1, 20, COMPLETED, "223-ФЗ")])
    observations.stream_due_stage_refresh(poll_stream, data_dir, data_dir)
    if not with_documents:
        assert load(fetch(3, "/results.html", CARD_TEMPLATE.format(REVIEW))) == (
            1,
            2,
            120,
            1,
        )
    assert load(detail(4, "Конкурс")) == (3, 2, 120, 2)
