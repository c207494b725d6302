"""Tests that targets follow source weights and sampling preserves inclusion probabilities and totals."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when

from tenderlake.llm import jobs
from tenderlake.llm.mixing import (
    run_flight_phase,
    run_landing_phase,
    plan_mix,
    cyclic_weights,
    apply_mix_plan,
    with_mix_plan,
)
from tests.llm.corpus import document, edge_case_documents, read_rows
from tests.support.tables import assert_same_rows, records


def count_words(row):
    return len((row["text"] or "").encode().split())


def expected_target_sizes(rows):
    """Split 150% of the corpus by weights 5, 2 and 1, cap sources at 2x and redistribute the excess."""
    sizes = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row["source"] is None, row["source"])):
        sizes[row["source"]] += count_words(row)
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sizes)}
    targets, excess = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
    while excess and weights:
        for source, weight in weights.items():
            targets[source] += excess * weight / sum(weights.values())
        excess = sum(max(targets[source] - 2 * sizes[source], 0) for source in weights)
        targets = {
            source: min(target, 2.0 * sizes[source])
            for source, target in targets.items()
        }
        weights = {
            name: weight
            for name, weight in weights.items()
            if targets[name] < 2 * sizes[name]
        }
    return sizes, targets


def assert_balanced(result, rows):
    sizes, targets = expected_target_sizes(rows)
    assert len(result) == len(rows)
    for source, target in targets.items():
        source_rows = [row for row in result if row["source"] == source]
        epochs = target / sizes[source]
        assert all(row["source_size"] == sizes[source] for row in source_rows)
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert all(abs(row["copies"] - epochs) < 1 for row in source_rows)
        sampled_size = sum(row["copies"] * row["size"] for row in source_rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in source_rows) / 2
        assert (
            abs(sum(row["copies"] for row in source_rows) - epochs * len(source_rows))
            <= 3
        )


def test_flight_phase_preserves_totals_and_expected_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.uniform(0.1, 0.9, 12)
    balancing_vars = np.column_stack([rng.lognormal(5, 1, 12).round(), np.ones(12)])
    trials = np.array(
        [run_flight_phase(probabilities, balancing_vars, rng) for _ in range(1_500)]
    )
    assert np.allclose(trials @ balancing_vars, probabilities @ balancing_vars)
    assert ((trials > 0) & (trials < 1)).sum(axis=1).max() <= 2
    assert abs(trials.mean(axis=0) - probabilities).max() < 0.05


@pytest.mark.parametrize("size", [0, 7])
def test_samples_expected_number_of_equal_size_documents(size):
    balancing_vars = np.tile([size, 1.0], (50, 1))
    assert (
        run_landing_phase(
            run_flight_phase(
                np.full(50, 0.305), balancing_vars, np.random.default_rng(0)
            ),
            balancing_vars,
        ).sum()
        == 15
    )


def test_targets_match_hand_computed_values(table):
    sizes = {"a": 10, "b": 30, "c": 40, None: 20}
    docs = table(
        [document(size, "w " * size, source) for source, size in sizes.items()]
    )
    mixed = with_mix_plan(docs, plan_mix(docs, cyclic_weights([5, 2, 1]), 1.5, 2))
    assert dict(mixed.select("source", "target").collect()) == {
        "a": 20,
        "b": 60,
        "c": 30,
        None: 40,
    }


def test_mix_plan_handles_edge_case_documents(odd):
    plan = plan_mix(odd, cyclic_weights([5, 2, 1]), 1.5, 2, block_documents=16)
    result = records(with_mix_plan(odd, plan))
    assert_balanced(result, edge_case_documents())
    assert all(row["size"] == count_words(row) for row in result)
    rows = [{name: row[name] for name in odd.columns} for row in result]
    assert_same_rows(rows, edge_case_documents())
    expected = [
        row
        for row, planned_row in zip(rows, result)
        for _ in range(planned_row["copies"])
    ]
    assert_same_rows(apply_mix_plan(odd, plan), expected)


def test_multi_block_plan_is_balanced_and_independent_of_partitioning(spark):
    def build_plan(num_partitions):
        docs = spark.range(0, 3_000, numPartitions=num_partitions).selectExpr(
            "id AS doc_id", "'' AS text", "if(id < 10, 'unwanted', 'hot') AS source"
        )
        weight = when(col("source") == "hot", 1)
        size = pmod(F.hash("doc_id"), 1_000)
        return plan_mix(docs, weight, 0.4, size=size, block_documents=50)

    plan = build_plan(3)
    sampled_size, target = plan.agg(
        F.sum(col("size") * col("copies")), F.max("target")
    ).first()
    assert (
        abs(sampled_size - target) <= 500
    )  # Bernoulli sampling would be off by about 15,000.
    assert plan.filter("doc.source = 'unwanted' AND copies > 0").isEmpty()
    assert_same_rows(build_plan(7), plan)


def test_sample_report_is_balanced(spark, sample):
    result = records(jobs.source_mix(spark, sample.path))
    assert_balanced(result, read_rows(sample.path))
    assert all(
        row["taken"] == row["copies"] * row["size"] <= 2 * row["size"] for row in result
    )
