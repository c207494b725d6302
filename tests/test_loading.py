"""Tests for load and refresh output, idempotency, and recovery after interrupted runs."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2

from tenderlake.operators.cleaning import CARD_STEP, STAGE_STEP, CleaningStep
from tenderlake.operators.search import SearchRequest
from tenderlake.plans import (
    loading,
    loading_sql,
    pages,
    records_sql,
    stages,
    stages_sql,
)
from tenderlake.plans import records as record_jobs
from tenderlake.sources import schemas
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import (
    DOCUMENTS,
    OBSERVATIONS,
    PAGES,
    RAW_TENDERS,
    TENDERS,
)
from tests.support import dom, loads
from tests.support.awkward import DIMENSIONS, STORED_NUMBERS
from tests.support.tables import Dataset, assert_same_rows, pick, stopped_before


def test_load_from_pages(spark, dataset, tmp_path):
    inserted_df = loading.load_tenders_from_pages(spark, dataset.path, tmp_path)
    assert_same_rows(inserted_df, loads.tenders_from_pages(dataset))
    input_df = Lake(spark, dataset.path).read(TENDERS)
    output_df = Lake(spark, tmp_path).read(TENDERS)
    assert_same_rows(output_df.filter("loaded_by IS NULL"), input_df)
    assert (
        output_df.select("tender_id").distinct().count()
        == input_df.count() + inserted_df.count()
    )


def test_cards_are_quarantined_once_and_rerun_inserts_nothing(spark, awkward, tmp_path):
    loading.load_tenders_from_pages(spark, awkward.path, tmp_path)
    assert loading.load_tenders_from_pages(spark, awkward.path, tmp_path).isEmpty()

    cards = loads.numbered_cards(
        awkward, dom.page_records(awkward.rows(PAGES)), "record_id"
    )
    rejected = awkward.sql(records_sql.QUARANTINE_BAD_RECORDS, (RAW_TENDERS, cards))
    reasons = {row["record_id"]: row["reject_reason"] for row in rejected}
    for index, card in enumerate(cards):
        if not card["has_detail"] and reasons.get(index) not in (
            "unsupported_law",
            "no_number",
        ):
            reasons[index] = "no_detail"
    columns = schemas.REJECTED_CARDS.columns
    expected = [
        pick({**cards[index], "reject_reason": reason}, *columns)
        for index, reason in reasons.items()
    ]
    assert_same_rows(Lake(spark, tmp_path).read(schemas.REJECTED_CARDS), expected)


def test_interrupted_load_resumes_with_same_ids(spark, awkward, tmp_path):
    baseline_dir = tmp_path / "smooth"
    resumed_dir = tmp_path / "bumpy"
    loading.load_scraped_records(spark, awkward.path, baseline_dir)
    for table in (TENDERS, DOCUMENTS):
        with stopped_before(table, "insert"):
            loading.load_scraped_records(spark, awkward.path, resumed_dir)
    for _ in range(2):
        assert loading.load_scraped_records(spark, awkward.path, resumed_dir).isEmpty()
    for table in (TENDERS, DOCUMENTS, schemas.REJECTED_RECORDS):
        assert_same_rows(
            Lake(spark, resumed_dir).read(table), Lake(spark, baseline_dir).read(table)
        )


def test_new_tenders_do_not_reuse_ids_from_orphaned_documents(spark, awkward, tmp_path):
    orphan = {
        "document_id": 1,
        "tender_id": 10**12,
        "title": "old.pdf",
        "doc_path": "old.pdf",
    }
    tables = [
        *DIMENSIONS,
        (RAW_TENDERS, awkward.rows(RAW_TENDERS)),
        (DOCUMENTS, [orphan]),
    ]
    loading.upsert_amended_tenders(
        spark, Dataset.write(tmp_path, tables).path, tmp_path
    )
    assert (
        Lake(spark, tmp_path).read(TENDERS).agg(F.min("tender_id")).first()[0] > 10**12
    )


def test_initial_load_runs_without_tenders_table(spark, awkward, tmp_path):
    initial = Dataset.write(
        tmp_path, [*DIMENSIONS, (RAW_TENDERS, awkward.rows(RAW_TENDERS))]
    )
    expected = awkward.sql(loading_sql.LOAD_SCRAPED_RECORDS, (TENDERS, []))
    assert_same_rows(
        loading.load_scraped_records(spark, initial.path, initial.path), expected
    )


def test_search_and_load_for_single_request(spark, awkward, tmp_path):
    criteria = {
        "search_text": "сайты",
        "law_names": ["44-ФЗ"],
        "placed_from": date(2023, 1, 1),
    }
    expected = awkward.sql(
        loading_sql.SEARCH_AND_LOAD, (schemas.SEARCHES, [{"search_id": 0, **criteria}])
    )

    def run_load(request):
        return loading.search_and_load(spark, awkward.path, tmp_path, request=request)

    assert_same_rows(run_load(SearchRequest(**criteria)), expected)
    assert run_load(SearchRequest(**criteria)).isEmpty()
    record_ids = {row["record_id"] for row in expected}
    files_query = (
        f"SELECT DISTINCT record_id, unnest({loading_sql.FILE_NAMES}) FROM raw_tenders"
    )
    inserted_count = Lake(spark, tmp_path).read(DOCUMENTS).count() - len(
        awkward.rows(DOCUMENTS)
    )
    assert inserted_count == sum(
        row["record_id"] in record_ids for row in awkward.sql(files_query)
    )
    assert run_load(SearchRequest(law_names=["44-ФЗ", "1-ФЗ"])).isEmpty()
    assert Lake(spark, tmp_path).read(schemas.INVALID_SEARCHES).collect() == [
        (0, "law", "1-ФЗ")
    ]


STAGE_COLUMNS = ("stage_id", "stage_observed_at", "stage_observation_id")


@pytest.mark.parametrize(
    "job, table, changing",
    [
        (loading.register_documents, DOCUMENTS, ()),
        (stages.refresh_stages, TENDERS, STAGE_COLUMNS),
        (stages.refresh_stages_from_pages, TENDERS, STAGE_COLUMNS),
        (stages.expire_stale_tenders, TENDERS, ("stage_id",)),
    ],
)
def test_job_preserves_other_columns_and_is_idempotent(
    spark, awkward, tmp_path, job, table, changing
):
    input_df = Lake(spark, awkward.path).read(table)
    job(spark, awkward.path, tmp_path)
    first_run_df = Lake(spark, tmp_path).read(table)
    assert not first_run_df.exceptAll(input_df).isEmpty()
    assert input_df.drop(*changing).exceptAll(first_run_df.drop(*changing)).isEmpty()
    assert first_run_df.select(*table.key).distinct().count() == first_run_df.count()
    job(spark, awkward.path, tmp_path)
    assert_same_rows(Lake(spark, tmp_path).read(table), first_run_df)


def test_upsert_deduplicates_by_reg_number_without_orphaning_documents(
    spark, awkward, tmp_path
):
    lake, ids_by_number = Lake(spark, tmp_path), {}
    loading.upsert_amended_tenders(spark, awkward.path, tmp_path)
    first_run_df = lake.read(TENDERS)
    input_df = Lake(spark, awkward.path).read(TENDERS)
    for row in sorted(awkward.rows(TENDERS), key=lambda row: row["tender_id"]):
        ids_by_number.setdefault(row["reg_number"], []).append(row["tender_id"])
    canonical_ids = {
        tender_id: ids[0] for ids in ids_by_number.values() for tender_id in ids
    }

    assert (
        first_run_df.count()
        == first_run_df.select("reg_number").distinct().count()
        > len(ids_by_number)
        < len(canonical_ids)
    )
    updated_columns = ("tender_name", "price", "end_date", "updated_at")
    canonical_df = input_df.filter(col("tender_id").isin(*canonical_ids.values()))
    assert not canonical_df.exceptAll(first_run_df).isEmpty()
    assert (
        canonical_df.drop(*updated_columns)
        .exceptAll(first_run_df.drop(*updated_columns))
        .isEmpty()
    )
    remapped_documents = [
        {**row, "tender_id": canonical_ids.get(row["tender_id"], row["tender_id"])}
        for row in awkward.rows(DOCUMENTS)
    ]
    assert_same_rows(lake.read(DOCUMENTS), remapped_documents)
    rejected = awkward.sql(records_sql.QUARANTINE_BAD_RECORDS)
    assert lake.read(schemas.REJECTED_RECORDS).count() == len(rejected)

    loading.upsert_amended_tenders(spark, awkward.path, tmp_path)
    assert_same_rows(lake.read(TENDERS), first_run_df)


def test_refresh_from_pages(spark, dataset):
    cards = loads.numbered_cards(
        dataset, dom.cards(dataset.rows(PAGES)), "observation_id"
    )
    reg_numbers = {row["tender_id"]: row["reg_number"] for row in dataset.rows(TENDERS)}
    actual_df = stages.refresh_stages_from_pages(spark, dataset.path)
    expected = [
        pick(
            {**cards[index], **row, "reg_number": reg_numbers[row["tender_id"]]},
            *actual_df.columns,
        )
        for row in dataset.sql(stages_sql.REFRESH_STAGES, (OBSERVATIONS, cards))
        if (index := row["observation_id"]) is not None
    ]
    assert_same_rows(actual_df, expected)


def test_refresh_by_reg_number_writes_only_matching_rows(spark, awkward, tmp_path):
    tender_ids = {
        row["tender_id"]
        for row in awkward.rows(TENDERS)
        if row["reg_number"] == STORED_NUMBERS[0]
    }
    all_rows = awkward.sql(stages_sql.REFRESH_STAGES)
    expected = [
        row
        for row in all_rows
        if row["observation_id"] and row["tender_id"] in tender_ids
    ]
    actual_df = stages.refresh_stages(
        spark, awkward.path, tmp_path, reg_number=STORED_NUMBERS[0]
    )
    assert_same_rows(actual_df.filter("observation_id IS NOT NULL"), expected)
    stages.refresh_stages(spark, awkward.path, tmp_path, reg_number=STORED_NUMBERS[0])
    assert len(Lake(spark, tmp_path).parts(TENDERS)) == 1
    part_dirs = Lake(spark, tmp_path).parts(schemas.TENDER_STAGES)
    assert [spark.read.parquet(str(path)).count() for path in part_dirs] == [
        len(expected),
        0,
    ]


def test_expiry_writes_only_changed_stages(spark, awkward, tmp_path):
    stages.expire_stale_tenders(spark, awkward.path, tmp_path)
    query = f"FROM ({stages_sql.EXPIRE_STALE_TENDERS}) WHERE stage_id <> old_stage_id"
    output_df = (
        Lake(spark, tmp_path)
        .read(schemas.TENDER_STAGES)
        .select("tender_id", "stage_id")
    )
    assert_same_rows(
        output_df, [pick(row, *output_df.columns) for row in awkward.sql(query)]
    )


def test_quarantine_preserves_records_rejected_by_other_jobs(spark, awkward, tmp_path):
    lake = Lake(spark, awkward.path, tmp_path)
    lake.insert(schemas.REJECTED_RECORDS, spark.range(-1, 0).toDF("record_id"))
    rejected_df = record_jobs.quarantine_bad_records(spark, awkward.path, tmp_path)
    assert lake.read(schemas.REJECTED_RECORDS).count() == rejected_df.count() + 1


def test_quarantine_splits_records_without_data_loss(spark, awkward, tmp_path):
    record_jobs.quarantine_bad_records(spark, awkward.path, tmp_path)
    lake = Lake(spark, awkward.path, tmp_path)
    rejected_df = lake.read(schemas.REJECTED_RECORDS).drop("reject_reason")
    assert_same_rows(
        lake.read(schemas.ACCEPTED_RECORDS).union(rejected_df),
        lake.read(RAW_TENDERS).distinct(),
    )


def test_custom_cleaning_steps_run_in_priority_order(spark, awkward):
    steps = [
        CleaningStep(
            STAGE_STEP + 1, lambda df: df.withColumn("price", col("price") * 2)
        ),
        CleaningStep(CARD_STEP - 1, lambda df: df.withColumn("price", lit("1,5 ₽"))),
    ]
    repriced_rows = [{**row, "price": "1,5"} for row in awkward.rows(RAW_TENDERS)]
    query = (
        f"SELECT * REPLACE (price * 2 AS price) FROM ({records_sql.NORMALIZE_RECORDS})"
    )
    expected = awkward.sql(query, (RAW_TENDERS, repriced_rows))
    assert_same_rows(
        record_jobs.normalize_records(spark, awkward.path, extra_steps=steps), expected
    )


def test_legacy_pipeline_applies_legacy_rules(spark, awkward):
    expected = awkward.sql(
        f"""SELECT n.* REPLACE (legacy_days AS deadline_days, legacy_pct AS security_pct,
            if(placement_date < DATE '2024-02-01' AND stage_id > 0, 3, stage_id) AS stage_id)
        FROM ({records_sql.NORMALIZE_RECORDS}) n
        JOIN ({records_sql.DERIVE_DEADLINES}) USING (record_id)
        JOIN ({records_sql.DERIVE_CONTRACT_SECURITY}) USING (record_id)"""
    )
    assert_same_rows(
        record_jobs.normalize_records(spark, awkward.path, legacy=True), expected
    )


def test_current_pages_are_partitioned_by_page_kind(spark, awkward, tmp_path):
    report_df = pages.latest_pages(spark, awkward.path, tmp_path).dropna()
    output_df = Lake(spark, tmp_path).read(schemas.CURRENT_PAGES)
    output_df = output_df.withColumn("html_sha256", sha2("html", 256)).drop("html")
    assert_same_rows(output_df, report_df.select(output_df.columns))
    assert list(Path(tmp_path).glob("current_pages/*/page_kind=detail"))
