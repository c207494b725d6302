"""Tests that per-document decisions are applied to the correct rows without shuffling text."""

import threading

import pytest
from pyspark.sql.functions import length, zeroifnull

import corpus_pipeline
from tenderlake.concurrency import run_concurrently
from tenderlake.llm import documents, jobs
from tenderlake.llm.documents import (
    document_key,
    materialized,
    replicate_rows,
    exclude_documents,
)
from tenderlake.operators.skew import BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES
from tenderlake.sources.folders import materialize
from tests.llm.corpus import (
    document,
    make_documents,
    edge_case_documents,
    count_text_shuffles,
)
from tests.support.tables import assert_same_rows, settings


def copy_counts_by_length(docs):
    copies = (zeroifnull(length("text")) % 6).alias("copies")
    return materialize(
        docs.select(document_key(), copies).filter("copies != 1").distinct()
    )


def repeat_rows_by_length(rows):
    return [row for row in rows for _ in range(len(row["text"] or "") % 6)]


@pytest.mark.parametrize("broadcast_bytes", [0, DEFAULT_BROADCAST_BYTES])
def test_replicate_and_exclude_handle_duplicate_ids_and_bit_collisions(
    spark, table, harsh, broadcast_bytes
):
    colliding_ids = [9, 9, 9 + 2**30, 9 - 2**30, 9 + 2**62, -1, None, -(2**63), 0]
    rows = edge_case_documents() + [
        document(doc_id, "x" * size) for size, doc_id in enumerate(colliding_ids)
    ]
    docs = table(rows)
    with settings(spark, {BROADCAST_SETTING: str(broadcast_bytes)}):
        assert_same_rows(
            replicate_rows(docs, copy_counts_by_length(docs)),
            repeat_rows_by_length(rows),
        )
        remaining_rows = [row for row in rows if len(row["text"] or "") % 6 == 1]
        assert_same_rows(
            exclude_documents(docs, copy_counts_by_length(docs)), remaining_rows
        )


def test_unique_ids_avoid_text_shuffle(table, no_broadcasts):
    rows = make_documents("x" * size for size in range(100))
    docs = table(rows)
    result = replicate_rows(docs, copy_counts_by_length(docs))
    assert count_text_shuffles(result) == 0
    assert_same_rows(result, repeat_rows_by_length(rows))
    assert_same_rows(
        exclude_documents(docs, copy_counts_by_length(docs).limit(0)), rows
    )
    assert replicate_rows(table([]), copy_counts_by_length(docs)).collect() == []


def test_only_last_stage_shuffles_text_without_broadcasts(spark, sample, no_broadcasts):
    docs = jobs.read_table(spark, sample.path)
    shuffle_counts = []
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sample.path)
        shuffle_counts.append(count_text_shuffles(result))
        docs = materialize(result)
    assert shuffle_counts == [0, 0, 0, 0, 1]
    with settings(spark, {BROADCAST_SETTING: str(DEFAULT_BROADCAST_BYTES)}):
        assert_same_rows(docs, corpus_pipeline.run(spark, sample.path))


def test_concurrent_materialized_calls_restore_session_config(spark):
    first_started, second_started, first_finished = (
        threading.Event() for _ in range(3)
    )
    conf_key = documents._SHUFFLE_CLEANUP_CONF
    observed_values = []

    @materialized
    def blocking_step(df, started, wait_for):
        started.set()
        assert wait_for.wait(120)
        observed_values.append(spark.conf.get(conf_key))
        return df

    def run_first():
        blocking_step(spark.range(1), first_started, second_started)
        first_finished.set()

    def run_second():
        assert first_started.wait(120)
        blocking_step(spark.range(1), second_started, first_finished)

    with settings(spark, {conf_key: "false"}):
        run_concurrently(spark, run_first, run_second)
        assert (observed_values, spark.conf.get(conf_key)) == (
            ["true", "true"],
            "false",
        )
