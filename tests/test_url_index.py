"""The URL index maps pages and downloads to pending registration numbers without a full scan."""

import pytest
from pyspark.sql.functions import col, expr

from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import (
    AWAITED_LINKS,
    DOCUMENTS,
    DOWNLOADS,
    PAGES,
    SEEN_CARDS,
    TENDERS,
    url_index_tables,
)
from tenderlake.streaming import downloads, pages
from tenderlake.vocabulary import BIDDING, DEFAULT_AS_OF
from tests.support.awkward import DIMENSIONS
from tests.support.crawl import CARD_TEMPLATE, detail, make_feeds, fetch
from tests.support.events import rows_read
from tests.support.tables import Dataset, stopped_before

INDEX, NOTES = url_index_tables(AWAITED_LINKS)

# Synthetic documents page with a single attachment.
FILE_URL = "https://portal.example/filestore/1"
LISTING = f"""<h2>Документация по закупке</h2><div><div>Прикрепленные файлы</div>
    <div class="attachment"><span class="section__value">
    <a href="{FILE_URL}" title="a.txt">a.txt</a></span></div></div>"""


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path, tmp_path)


def links(lake, **urls):
    rows = [(reg_number, "a.pdf", url) for reg_number, url in urls.items()]
    return lake.spark.createDataFrame(
        rows, "reg_number string, title string, url string"
    )


def find_numbers_for_urls(lake, *urls):
    batch_df = lake.spark.createDataFrame([(url,) for url in urls], "url string")
    return {
        row.reg_number
        for row in downloads.find_numbers_for_downloads(lake, batch_df).collect()
    }


def test_missing_or_small_table_is_not_indexed(lake):
    assert find_numbers_for_urls(lake, "form") == set()
    lake.replace(AWAITED_LINKS, links(lake, a="form", b="plan", c=None))
    assert find_numbers_for_urls(lake, "form", None) == {"a"}
    assert not lake.exists(INDEX)


@pytest.mark.usefixtures("no_broadcasts")
def test_lookup_finds_all_rows_after_crash_merge_and_compaction(lake):
    lake.replace(AWAITED_LINKS, links(lake, a="form", b="form", c="plan", d=None), 8)
    with stopped_before(NOTES, "replace"):
        find_numbers_for_urls(lake, "form")
    assert find_numbers_for_urls(lake, "form", "form", None, "unknown") == {"a", "b"}
    assert find_numbers_for_urls(lake) == set()

    parts_before_merge = lake.parts(INDEX), lake.parts(NOTES)
    lake.merge(
        AWAITED_LINKS, links(lake, c="form", e="form"), removed=links(lake, a=None)
    )
    assert find_numbers_for_urls(lake, "form") >= {"b", "c", "e"}
    assert (lake.parts(INDEX), lake.parts(NOTES)) == parts_before_merge

    lake.compact(AWAITED_LINKS)
    assert (
        find_numbers_for_urls(lake, "form"),
        find_numbers_for_urls(lake, "plan"),
    ) == ({"b", "c", "e"}, set())


def test_lookup_cost_is_independent_of_table_size(spark, tmp_path):
    def count_rows_read(num_links):
        lake = Lake(spark, tmp_path, tmp_path / str(num_links))
        links_df = spark.range(num_links).select(
            col("id").alias("reg_number"), expr("'file ' || id DIV 2").alias("url")
        )
        lake.replace(AWAITED_LINKS, links_df, num_links // 1_000)
        find_numbers_for_urls(lake, "file 0")
        with rows_read(spark, tmp_path / f"log {num_links}") as task_row_counts:
            assert find_numbers_for_urls(lake, "file 7") == {"14", "15"}
        return sum(task_row_counts)

    small_table_reads = count_rows_read(4_000)
    large_table_reads = count_rows_read(40_000)
    assert 0 < large_table_reads < 1.5 * small_table_reads and large_table_reads < 2_000


def test_late_pages_and_downloads_are_matched_to_tender_via_indexes(spark, tmp_path):
    data_dir = Dataset.write(tmp_path, DIMENSIONS).path
    page_feed, download_feed = make_feeds(spark, tmp_path, PAGES, DOWNLOADS)

    def load_and_count_files(feed, row, indexed_table=None):
        if indexed_table:
            Lake(spark, data_dir, data_dir).compact(indexed_table, 4)
        feed.deliver([row])
        added_df = pages.stream_load_with_documents(
            page_feed.stream, download_feed.stream, data_dir, data_dir
        )
        assert not indexed_table or Lake(spark, data_dir).exists(
            url_index_tables(indexed_table)[0]
        )
        return [tender.file_count for tender in added_df.collect()]

    download = dict(zip(DOWNLOADS.columns, (1, DEFAULT_AS_OF, FILE_URL, 200, b"terms")))
    assert (
        load_and_count_files(
            page_feed, fetch(1, "/search/results.html", CARD_TEMPLATE.format(BIDDING))
        )
        == []
    )
    assert load_and_count_files(page_feed, detail(2, "Конкурс"), SEEN_CARDS) == [0]
    assert load_and_count_files(
        page_feed, fetch(3, "/documents", LISTING), TENDERS
    ) == [0]
    assert load_and_count_files(download_feed, download, AWAITED_LINKS) == [1]
    assert Lake(spark, data_dir).read(DOCUMENTS).select("title").collect() == [
        ("a.txt",)
    ]
