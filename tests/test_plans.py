"""Tests that the physical plans scale to large inputs."""

import re
from datetime import date
from decimal import Decimal

import pytest

from tenderlake.operators.search import SearchRequest
from tenderlake.operators.skew import prefilter_by_ids
from tenderlake.plans import (
    attachments,
    market,
    pages,
    records,
    search,
    stages,
    storing,
)
from tenderlake.sources.lake import Lake
from tests.support.tables import assert_same_rows, settings


@pytest.fixture
def plan_of(spark, sample, capsys, monkeypatch):
    """Return a function that captures a job's physical plan with auto-broadcast disabled."""
    monkeypatch.setattr(Lake, "read_parallel", Lake.read)

    def explain_job(job, **options):
        spark_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "99",
        }
        with settings(spark, spark_conf):
            job(spark, sample.path, **options).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "job",
    [
        pages.extract_result_cards,
        pages.extract_details_223,
        pages.extract_labelled_values,
        pages.extract_attachment_links,
    ],
)
def test_pages_are_parsed_once_without_shuffle(plan_of, job):
    plan = plan_of(job)
    assert plan.count(") MapInArrow") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    [
        pages.assemble_page_records,
        pages.pending_page_fetches,
        attachments.route_attachments,
        attachments.expand_nested_archives,
        attachments.storage_by_file_type,
    ],
)
def test_no_html_or_payload_is_shuffled(plan_of, job):
    exchange_inputs = re.findall(r"Exchange\nInput .*", plan_of(job))
    assert exchange_inputs and not re.search(
        "html#|markup#|payload#", "".join(exchange_inputs)
    )


@pytest.mark.parametrize(
    "job, tables, most_moves",
    [
        (pages.latest_pages, "awkward", 2),
        (storing.store_attachments, "sample", 2),
        # Some of the latest downloads here have no payload, so earlier ones are read separately.
        (storing.store_attachments, "awkward", 3),
    ],
)
def test_without_broadcasts_payloads_are_prefiltered_before_shuffle_and_never_staged(
    spark, request, no_broadcasts, monkeypatch, job, tables, most_moves
):
    df_class, written_dfs = type(spark.range(0)), []
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    job(spark, request.getfixturevalue(tables).path)

    def walk_plan(plan):
        yield plan
        children = plan.children()
        for index in range(children.size()):
            yield from walk_plan(children.apply(index))

    exchanges = []
    for df in written_dfs:
        assert "binary" not in dict(df.dtypes).values()
        plan = df._jdf.queryExecution().executedPlan()
        for node in walk_plan(
            plan.initialPlan() if "Adaptive" in plan.nodeName() else plan
        ):
            if "Exchange" in node.nodeName() and re.search(
                "payload#|html#", str(node.output())
            ):
                exchanges.append(node.toString())
    assert 0 < len(exchanges) <= most_moves
    assert all(
        re.search("BroadcastHashJoin .*bitmap_no.*LeftSemi", subtree)
        for subtree in exchanges
    )


def test_prefilter_by_ids_keeps_exactly_the_requested_ids(spark):
    ids_df = spark.range(-70_000, 70_000)
    requested_df = ids_df.filter("id % 977 = 0")
    assert_same_rows(prefilter_by_ids(ids_df, requested_df, "id"), requested_df)


@pytest.mark.parametrize(
    "job",
    [
        records.normalize_records,
        search.match_saved_searches,
        search.search_by_attributes,
        search.search_by_method_and_category,
        search.search_with_morphology,
        stages.stage_at_bid_close,
        market.open_tenders_per_day,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, job):
    assert not re.search("NestedLoop|Cartesian|Python|Arrow", plan_of(job))


def test_saved_searches_share_one_scan_without_shuffle(plan_of):
    plan = plan_of(search.match_saved_searches)
    assert plan.count("/tenders.parquet") == 1 and ") Exchange" not in plan
    assert re.search("PushedFilters.*GreaterThanOrEqual.end_date", plan)


def test_predicate_pushdown_and_column_pruning(plan_of):
    request = SearchRequest(min_price=Decimal(5), placed_from=date(2024, 1, 1))
    plan = plan_of(search.search_tenders, request=request)
    assert "GreaterThanOrEqual(price,5.00)" in plan
    assert "GreaterThanOrEqual(placement_date,2024-01-01)" in plan
    plan = plan_of(stages.refresh_candidates)
    assert "LessThanOrEqual(end_date,2024-03-31)" in plan and "tender_name" not in plan
