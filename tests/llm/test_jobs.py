"""Tests that pipeline stages chain correctly and every job handles empty tables."""

import pytest

import corpus_pipeline
from tenderlake.llm import jobs
from tenderlake.llm.token_counts import with_token_counts
from tenderlake.sources import folders
from tests.llm.corpus import (
    document,
    make_documents,
    physical_plan,
    generate_text,
    read_rows,
    write_table,
)
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_mixing import count_words, expected_target_sizes
from tests.llm.test_sharding import assert_shards_balanced
from tests.llm.test_simhash import with_cluster_representatives
from tests.support.tables import assert_same_rows, records


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "benchmark", "labels"):
        write_table(folder, name, [], files=1)
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, sample):
    docs = jobs.read_table(spark, sample.path)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = folders.materialize(stage(spark, docs, sample.path))
        stage_outputs.append(records(docs))
    filtered, deduplicated, decontaminated, mixed, sharded = stage_outputs

    scores = records(jobs.quality_scores(spark, sample.path))
    accepted_ids = {row["doc_id"] for row in scores if row["kept"]}
    assert_same_rows(
        filtered,
        [row for row in read_rows(sample.path) if row["doc_id"] in accepted_ids],
    )
    assert_same_rows(
        deduplicated,
        [
            row
            for row, _, representative in with_cluster_representatives(filtered)
            if row is representative
        ],
    )
    overlaps = reference_contamination(
        deduplicated, read_rows(sample.path, "benchmark")
    )
    assert_same_rows(
        decontaminated,
        [
            row
            for row, overlap in zip(deduplicated, overlaps)
            if not overlap["hit_words"]
        ],
    )
    assert len(scores) > len(filtered) > len(deduplicated) > len(decontaminated)

    for source, target in expected_target_sizes(decontaminated)[1].items():
        sampled_words = sum(
            count_words(row) for row in mixed if row["source"] == source
        )
        assert sampled_words == pytest.approx(target, rel=0.05)
    assert all(row in decontaminated for row in mixed)
    assert_shards_balanced(sharded, jobs.SHARDS)
    assert_same_rows(docs.drop("shard", "slot"), mixed)


def test_pipeline_handles_edge_case_documents(spark, odd_folder):
    input_rows = read_rows(odd_folder)
    sharded = corpus_pipeline.run(spark, odd_folder)
    assert_shards_balanced(records(sharded), jobs.SHARDS)
    assert all(row in input_rows for row in records(sharded.drop("shard", "slot")))


def test_pipeline_keeps_exactly_the_valid_documents(spark, tmp_path):
    valid = make_documents(generate_text(i, 60) for i in range(40))
    valid.append(document(None, generate_text("no id", 60), None))
    low_quality = [document(100 + i, f"$$$ {i} !!! " * 30) for i in range(12)]
    duplicates = [
        valid[0],
        document(200, valid[1]["text"]),
        document(None, valid[2]["text"]),
    ]
    blank = [document(300, None), document(301, " ")]
    contaminated = document(400, generate_text("leak", 60))
    rows_by_label = {1: valid[:30], 0: low_quality[:8]}
    labels = [
        row | {"quality": label}
        for label, rows in rows_by_label.items()
        for row in rows
    ]
    write_table(
        tmp_path, "documents", [*valid, *low_quality, *duplicates, *blank, contaminated]
    )
    write_table(tmp_path, "labels", labels)
    write_table(
        tmp_path, "benchmark", [{"item_id": 1, "text": generate_text("leak", 12)}]
    )
    sharded = corpus_pipeline.run(spark, str(tmp_path))
    assert_same_rows(sharded.drop("shard", "slot").distinct(), valid)


@pytest.mark.parametrize(
    "job",
    [
        jobs.deduplicated_lines,
        jobs.source_mix,
        jobs.repeated_strings,
        jobs.benchmark_overlap,
        jobs.shard_layout,
        jobs.exact_copies,
        jobs.quality_scores,
        jobs.near_copies,
        jobs.source_audit,
        jobs.similar_documents,
        corpus_pipeline.run,
    ],
)
def test_jobs_return_no_rows_for_empty_tables(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


@pytest.mark.parametrize("operator", [with_token_counts, jobs.run_report])
def test_token_counts_and_run_report_handle_empty_table(spark, empty_folder, operator):
    assert operator(jobs.read_table(spark, empty_folder)).collect() == []


@pytest.mark.parametrize(
    "job", [jobs.deduplicated_lines, jobs.benchmark_overlap, jobs.shard_layout]
)
def test_native_operators_avoid_python_execution_and_cross_joins(
    spark, odd_folder, written_plans, job
):
    plans = [physical_plan(job(spark, odd_folder)), *written_plans]
    assert len(plans) > 1
    for forbidden_node in (
        "Python",
        "Pandas",
        "Arrow",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    ):
        assert not any(forbidden_node in plan for plan in plans)
