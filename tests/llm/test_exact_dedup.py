"""Tests that exact deduplication keeps one row per text and shuffles few unique rows."""

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from tenderlake.llm import exact_dedup, jobs, jobs_sql
from tenderlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_copies,
    flag_candidate_duplicates,
)
from tests.llm.corpus import ascii_lower, edge_case_documents
from tests.support.tables import assert_same_rows


def group_duplicates(rows):
    """Group rows by normalised text, with the row to keep first in each group."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is None, -(row["doc_id"] or 0))
    ):
        groups[ascii_lower(row["text"])].append(row)
    return groups


def test_edge_case_documents_match_reference(odd):
    expected = [
        {
            "doc_id": row["doc_id"],
            "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
            "keep_id": rows[0]["doc_id"],
            "group_size": len(rows),
            "kept": rank == 0,
        }
        for text, rows in group_duplicates(edge_case_documents()).items()
        for rank, row in enumerate(rows)
    ]
    assert_same_rows(find_copies(odd).drop("doc"), expected)


def test_drop_exact_duplicates_keeps_one_full_row_per_text(odd):
    assert_same_rows(
        drop_exact_duplicates(odd),
        [rows[0] for rows in group_duplicates(edge_case_documents()).values()],
    )


def test_small_filter_flags_all_duplicates_with_few_false_positives(spark):
    # The first and last 500 of the 20,000 rows duplicate each other and are in different partitions.
    docs = spark.range(0, 20_000, numPartitions=3).selectExpr(
        "id doc_id", "hex(id % 19500) text"
    )
    flagged = flag_candidate_duplicates(docs, max_filter_bytes=12_288)
    has_duplicate = col("doc_id") % 19_500 < 500
    candidate_counts = dict(
        flagged.filter("suspect").groupBy(has_duplicate).count().collect()
    )
    assert flagged.count() == 20_000
    assert candidate_counts[True] == 1_000
    assert candidate_counts.get(False, 0) < 200


def test_many_blocks_and_saturated_filter_need_no_extra_writes(
    spark, written_plans, monkeypatch
):
    docs = spark.range(0, 40_000, numPartitions=3).selectExpr(
        "id doc_id", "hex(id % 30000) text"
    )
    baseline = find_copies(docs)
    baseline_writes = len(written_plans)
    monkeypatch.setattr(exact_dedup, "BLOCK_ROWS", 5_000)
    saturated = find_copies(docs, max_filter_bytes=4_096)
    assert len(written_plans) == 2 * baseline_writes
    assert saturated.filter("kept").count() == 30_000
    assert baseline.exceptAll(saturated).isEmpty()


def test_full_block_finds_all_duplicates_with_few_false_positives():
    probes = np.random.default_rng(0).choice(
        2**32, exact_dedup.BLOCK_ROWS, replace=False
    )
    partitions = np.array_split(np.append(probes, probes[:1_000]) + (7 << 32), 20)
    packed_batches = (
        next(exact_dedup._pack_probes([pa.record_batch({"probe": part})]))
        for part in partitions
    )
    candidates = pa.Table.from_batches(
        exact_dedup._find_candidate_probes(packed_batches)
    )["probe"].to_numpy()
    assert np.isin(partitions[0][:1_000], candidates).all()
    assert len(candidates) - 1_000 < len(probes) / 1_000


def test_sample_report_matches_sql(spark, sample):
    assert_same_rows(
        jobs.exact_copies(spark, sample.path), sample.sql(jobs_sql.EXACT_DUPLICATES)
    )


def test_heavily_duplicated_row_is_spread_across_tasks_and_kept_once(
    spark, no_broadcasts
):
    docs = spark.range(0, 900, numPartitions=6).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "if(id % 3 = 0, 'same', string(id)) AS text",
    )
    copies = find_copies(docs).selectExpr("*", "input_file_name() AS task")
    duplicate_rows = copies.filter("doc_id IS NULL").collect()
    assert [row.group_size for row in duplicate_rows] == [300] * 300
    assert sum(row.kept for row in duplicate_rows) == 1
    assert len({row.task for row in duplicate_rows}) > 1
