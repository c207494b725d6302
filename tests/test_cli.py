"""Test that the CLI forwards its options to jobs."""

from datetime import date

import pytest

from tenderlake import cli
from tenderlake.operators.search import SearchRequest
from tenderlake.plans import search, stages_sql
from tenderlake.sources.schemas import PAGES
from tenderlake.streaming import streams_sql
from tests.support.tables import Feed, assert_same_rows


@pytest.fixture
def run(spark, awkward, tmp_path):
    def run_and_read(job, *options):
        result_path = str(tmp_path / "result")
        cli.main(
            [
                job,
                "--input-dir",
                awkward.path,
                "--save",
                result_path,
                *map(str, options),
            ]
        )
        return spark.read.parquet(result_path)

    return run_and_read


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in cli.find_jobs().items()
    )
    assert (
        "load_tenders_from_pages" in help_text and "stream_stage_refresh" in help_text
    )


def test_as_of_accepts_timezone_offset(run, awkward):
    actual_df = run("refresh_candidates", "--as-of", "2024-04-01T00:00+12:00")
    assert_same_rows(actual_df, awkward.sql(stages_sql.REFRESH_CANDIDATES))


def test_builds_search_request_from_options(run, spark, awkward):
    actual_df = run(
        "search_tenders",
        "--search-text",
        "сайт",
        "--law-names",
        "44-ФЗ",
        "--placed-from",
        "2024-01-01",
    )
    request = SearchRequest("сайт", ["44-ФЗ"], placed_from=date(2024, 1, 1))
    assert_same_rows(
        actual_df, search.search_tenders(spark, awkward.path, request=request)
    )


def test_streaming_job_processes_all_available_input(run, spark, awkward, tmp_path):
    Feed(spark, PAGES, tmp_path / "feed").deliver(awkward.rows(PAGES))
    actual_df = run(
        "stream_crawl_health", "--feed-dir", tmp_path / "feed", "--output-dir", tmp_path
    )
    assert_same_rows(actual_df, awkward.sql(streams_sql.STREAM_CRAWL_HEALTH))
