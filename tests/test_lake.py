"""Test reads of directory-backed tables after each write mode and after interrupted writes."""

import threading
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tenderlake.concurrency import run_concurrently
from tenderlake.sources import dimensions, folders
from tenderlake.sources import lake as lake_module
from tenderlake.sources.lake import ConcurrentWriteError, Lake
from tenderlake.sources.schemas import DOCUMENTS, LAWS, STAGES
from tenderlake.streaming.runner import run_step
from tests.support.tables import Dataset, assert_same_rows


@pytest.fixture
def lake(spark, tmp_path):
    law_rows = [{"law_id": 1, "law": "one"}, {"law_id": 2, "law": "two"}]
    return Lake(
        spark, Dataset.write(tmp_path / "in", [(LAWS, law_rows)]).path, tmp_path / "out"
    )


def laws(lake, *rows):
    return lake.spark.createDataFrame(list(rows), LAWS.ddl)


def read_law_rows(lake):
    return sorted(map(tuple, lake.read(LAWS).collect()))


def test_output_is_self_contained_and_input_is_unchanged(spark, lake):
    lake.insert_missing(LAWS, laws(lake, (2, "again"), (3, "three"), (3, "three")))
    assert read_law_rows(Lake(spark, lake.output_dir)) == [
        (1, "one"),
        (2, "two"),
        (3, "three"),
    ]
    assert read_law_rows(Lake(spark, lake.input_dir)) == [(1, "one"), (2, "two")]


def test_merge_upserts_deletes_and_triggers_compaction(lake, monkeypatch):
    monkeypatch.setattr(lake_module, "MAX_FOLDERS_READ", 3)
    lake.merge(
        LAWS, laws(lake, (1, "changed"), (3, "added")), removed=laws(lake, (2, None))
    )
    assert read_law_rows(lake) == [(1, "changed"), (3, "added")]
    lake.insert(LAWS, laws(lake, (2, "back")))
    lake.merge(LAWS, laws(lake, (1, None)))
    assert read_law_rows(lake) == [(1, None), (2, "back"), (3, "added")]
    assert max(Path(lake.output_dir, LAWS.name).iterdir()).match("00000005-*-snapshot")


def documents(spark, start, end, title=None):
    title_col = lit(title) if title else expr("sha1(string(id))")
    df = spark.range(start, end, 1, 1).select("id", "id", title_col)
    return df.toDF("document_id", "tender_id", "title")


@pytest.fixture
def long_history(spark, lake, monkeypatch):
    """Limit reads to three folders, write a 20,000-document snapshot and return its path."""
    monkeypatch.setattr(lake_module, "MAX_FOLDERS_READ", 3)
    lake.replace(DOCUMENTS, documents(spark, 0, 20_000), min_buckets=8)
    return lake.parts(DOCUMENTS)[0]


def test_small_writes_are_compacted_without_rewriting_snapshot(
    spark, lake, long_history
):
    def make_doc(document_id, title=None):
        return documents(spark, document_id, document_id + 1, title)

    def read_count_and_changes():
        df = Lake(spark, lake.output_dir).read(DOCUMENTS).select("document_id", "title")
        return df.count(), sorted(df.filter("length(title) < 40").collect())

    for document_id in (20_000, 20_001, 20_002):
        lake.insert(DOCUMENTS, make_doc(document_id, "new"))
    assert lake.parts(DOCUMENTS)[1].endswith("-all-insert")
    assert read_count_and_changes() == (
        20_003,
        [(20_000, "new"), (20_001, "new"), (20_002, "new")],
    )

    lake.merge(
        DOCUMENTS,
        make_doc(5, "changed"),
        removed=make_doc(6).union(make_doc(7)).union(make_doc(20_001)),
    )
    lake.merge(DOCUMENTS, make_doc(20_000, "changed"))
    lake.insert(DOCUMENTS, make_doc(7, "back"))
    lake.merge(DOCUMENTS, make_doc(5, "again"))
    expected = 20_001, [(5, "again"), (7, "back"), (20_000, "changed"), (20_002, "new")]
    snapshot, compacted_part = lake.parts(DOCUMENTS)
    assert snapshot == long_history and read_count_and_changes() == expected
    assert lake.read(DOCUMENTS, make_doc(6)).filter("tender_id = 6").isEmpty()
    assert lake.highest_ids(DOCUMENTS).agg(F.max("document_id")).first() == (20_002,)

    # Simulate an interrupted compaction.
    Path(compacted_part, "_SUCCESS").unlink()
    assert read_count_and_changes() == expected


def test_large_writes_trigger_new_snapshot(spark, lake, long_history):
    for start in (20_000, 30_000, 40_000):
        lake.insert(DOCUMENTS, documents(spark, start, start + 10_000))
    [snapshot] = lake.parts(DOCUMENTS)
    assert snapshot != long_history and lake.read(DOCUMENTS).count() == 50_000


def test_failed_write_leaves_table_unchanged(lake):
    lake.replace(LAWS, laws(lake, (7, "sound")))
    lake.replace(LAWS, laws(lake, (8, "half written")))
    Path(*lake.parts(LAWS), "_SUCCESS").unlink()
    assert read_law_rows(lake) == [(7, "sound")]
    Lake(lake.spark, lake.input_dir, lake.output_dir).insert(
        LAWS, laws(lake, (9, "next"))
    )
    assert read_law_rows(lake) == [(7, "sound"), (9, "next")]


def test_write_from_stale_read_is_rejected_without_data_loss(spark, lake):
    stale_df = lake.read(LAWS)
    Lake(spark, lake.input_dir, lake.output_dir).insert(LAWS, laws(lake, (3, "theirs")))
    with pytest.raises(ConcurrentWriteError, match=LAWS.name):
        lake.replace(LAWS, stale_df.filter("law_id > 1"))
    lake.replace(LAWS, lake.read(LAWS).filter("law_id > 1"))
    assert read_law_rows(lake) == [(2, "two"), (3, "theirs")]


def test_step_is_retried_after_write_conflict(spark, lake):
    read_barrier, attempts = threading.Barrier(2), []

    def insert_next_id(writer):
        next_id_df = writer.read(LAWS).agg((F.max("law_id") + 1).alias("law_id"))
        attempts.append(writer)
        if len(attempts) <= 2:
            read_barrier.wait(120)
        writer.insert(LAWS, next_id_df)

    writers = [Lake(spark, lake.input_dir, lake.output_dir) for _ in range(2)]
    run_concurrently(
        spark,
        *(
            partial(run_step, writer, partial(insert_next_id, writer))
            for writer in writers
        ),
    )
    assert [law_id for law_id, _ in read_law_rows(lake)] == [1, 2, 3, 4] and len(
        attempts
    ) > 2


def test_missing_table_raises_except_with_read_or_empty(lake):
    assert lake.read_or_empty(STAGES).collect() == []
    with pytest.raises(FileNotFoundError, match=STAGES.name):
        lake.read(STAGES)


def test_dimension_lookup_above_literal_row_limit(spark, tmp_path):
    rows = [
        {"law_id": key, "law": f"{key}-ФЗ"}
        for key in range(dimensions.MAX_LITERAL_ROWS + 1)
    ]
    lookups = Lake(spark, Dataset.write(tmp_path, [(LAWS, rows)]).path).dimensions
    laws_df = spark.range(999, 1_002).withColumn("law", lookups.law(col("id")))
    actual = (
        laws_df.withColumn("law_id", lookups.law_id(col("law"))).orderBy("id").collect()
    )
    assert actual == [
        (999, "999-ФЗ", 999),
        (1_000, "1000-ФЗ", 1_000),
        (1_001, None, None),
    ]


def test_scratch_scope_uses_shared_folder_and_cleans_up(spark):
    shared_dir = Path(spark.conf.get(folders.SHARED_FOLDER_SETTING))
    initial_paths = set(shared_dir.iterdir())
    with folders.scratch_scope():
        assert folders.materialize(spark.range(5)).count() == 5
        assert len(set(shared_dir.iterdir()) - initial_paths) == 1
    assert set(shared_dir.iterdir()) == initial_paths


def test_cluster_requires_shared_folder_setting():
    cluster_spark = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match=folders.SHARED_FOLDER_SETTING):
        folders.new_scratch_path(cluster_spark, "step")


@pytest.mark.usefixtures("no_broadcasts")
def test_read_for_filters_to_batch_ids_without_broadcast(spark, tmp_path):
    def make_docs(*ids):
        return DOCUMENTS.conform(
            spark.createDataFrame(ids, "document_id long, tender_id long")
        )

    lake = Lake(spark, tmp_path, tmp_path)
    lake.replace(DOCUMENTS, make_docs(*[(key, key // 2) for key in range(200)]))
    batch_df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "tender_id long")
    assert_same_rows(
        lake.read_for(DOCUMENTS, batch_df), make_docs((2, 1), (3, 1), (4, 2), (5, 2))
    )

    lake.merge(
        DOCUMENTS, make_docs((2, 50), (90, 2), (300, 7)), removed=make_docs((4, 2))
    )
    assert_same_rows(
        lake.read_for(DOCUMENTS, batch_df), make_docs((3, 1), (5, 2), (90, 2))
    )
