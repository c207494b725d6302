"""Tests that shards are balanced by bytes, contain each row once and have contiguous slots."""

import zlib
from bisect import bisect_right
from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq

from tenderlake.llm import jobs
from tenderlake.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    document,
    make_documents,
    edge_case_documents,
    physical_plan,
    generate_text,
    read_rows,
)
from tests.support.tables import assert_same_rows, pick, records


def size_of(row):
    return row.get("size") or len((row["text"] or "").encode()) + 16


def assert_shards_balanced(rows, num_shards):
    by_shard = [
        [row for row in rows if row["shard"] == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, by_shard)) == len(rows)
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in by_shard
    )
    target_bytes = sum(map(size_of, rows)) / num_shards
    tolerance = max(0.001 * target_bytes, max(map(size_of, rows)) / 2)
    for n, cumulative_bytes in enumerate(
        accumulate(sum(map(size_of, shard_rows)) for shard_rows in by_shard), 1
    ):
        assert abs(cumulative_bytes - n * target_bytes) <= tolerance


def test_shards_edge_case_documents_with_single_shuffle(odd):
    sharded = assign_shards(odd, 7)
    assert physical_plan(sharded).count("Exchange") == 1
    assert_shards_balanced(records(sharded), 7)
    assert_same_rows(sharded.drop("shard", "slot"), edge_case_documents())


def test_skewed_text_and_duplicate_rows_are_split_across_shards(table):
    rows = make_documents(
        [generate_text(i, 10) for i in range(400)] + ["hot " * 15] * 400
    )
    rows += [document(-1, "again " * 10)] * 400
    docs = table(rows)
    sharded = assign_shards(docs, 10)
    assert_shards_balanced(records(sharded), 10)
    assert_same_rows(assign_shards(docs.repartition(5), 10), sharded)


def test_duplicate_pairs_are_colocated_and_boundaries_match_reference_sort(table):
    docs = table(
        make_documents(
            [generate_text(i, 20) for i in range(1_000)] * 2 + [generate_text(0, 90)]
        )
    )
    rows = records(
        assign_shards(docs, 150, tolerance=0).selectExpr("*", "xxhash64(text) AS hash")
    )
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["hash"] % 2**64):
        groups[row["text"]].append(row)
    offsets = [0, *accumulate(sum(map(size_of, group)) for group in groups.values())]
    boundaries = [
        min(offsets, key=lambda offset: abs(offset - offsets[-1] * n / 150))
        for n in range(150)
    ]
    for offset, group in zip(offsets, groups.values()):
        assert {row["shard"] for row in group} == {bisect_right(boundaries, offset) - 1}


def test_fewer_rows_than_shards(table):
    assert_shards_balanced(
        records(assign_shards(table(make_documents(["one", None])), 5)), 5
    )


def test_large_shards_are_written_as_multiple_sorted_files(table, tmp_path):
    docs = table(make_documents(generate_text(i, 20) for i in range(300)))
    write_shards(assign_shards(docs, 2, piece_bytes=5_000), str(tmp_path / "shards"))
    rows_written = 0
    for folder in (tmp_path / "shards").glob("shard=*"):
        rows_by_file = [
            pq.read_table(file).to_pylist() for file in sorted(folder.glob("*.parquet"))
        ]
        assert len(rows_by_file) > 3 and all(
            sum(map(size_of, rows)) <= 5_000 for rows in rows_by_file
        )
        slots = [row["slot"] for rows in rows_by_file for row in rows]
        assert slots == list(range(len(slots)))
        rows_written += len(slots)
    assert rows_written == 300


def test_sample_report_is_balanced_and_colocates_small_duplicate_groups(spark, sample):
    result = records(jobs.shard_layout(spark, sample.path))
    assert_shards_balanced(result, 40)
    expected = [
        pick(row, "doc_id")
        | {"size": size_of(row), "text_crc32": zlib.crc32(row["text"].encode())}
        for row in read_rows(sample.path)
    ]
    assert_same_rows(
        [pick(row, "doc_id", "size", "text_crc32") for row in result], expected
    )

    groups = defaultdict(list)
    max_row_bytes = max(map(size_of, result))
    for row in result:
        groups[row["text_crc32"]].append(row)
    small_groups = [
        rows for rows in groups.values() if sum(map(size_of, rows)) <= max_row_bytes
    ]
    assert all(len({row["shard"] for row in rows}) == 1 for rows in small_groups)


def test_heavily_duplicated_row_is_sorted_across_partitions(spark):
    docs = spark.range(0, 3_000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "if(id % 3 = 0, 'same', string(id)) AS text",
    )
    sharded = assign_shards(docs, 7, tolerance=0, piece_bytes=4_000)
    assert_same_rows(sharded, assign_shards(docs, 7, tolerance=0))
    assignments = sorted(
        sharded.selectExpr("shard", "slot", "spark_partition_id()").collect()
    )
    partition_ids = [partition_id for _, _, partition_id in assignments]
    assert partition_ids == sorted(partition_ids)
    assert max(map(partition_ids.count, set(partition_ids))) < 300
