"""Tests that SimHash fingerprints match a reference and clusters match an all-pairs comparison."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tenderlake.llm import jobs
from tenderlake.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    with_near_duplicate_clusters,
)
from tests.llm.corpus import id_order, edge_case_documents, read_rows
from tests.support.tables import assert_same_rows


def to_signed_int64(value):
    return value - 2**64 * (value >= 2**63)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(fingerprints, distance):
    """Yield connected components of distinct fingerprints by brute-force Hamming distance search."""
    unvisited = set(fingerprints)
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                other for other in unvisited if (member ^ other).bit_count() <= distance
            }
            unvisited -= neighbors
            group += neighbors
        yield frozenset(group)


def with_cluster_representatives(rows):
    """Yield each row with its fingerprint and the row with the smallest id in its cluster."""
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    for group in components(fingerprints, 4):
        members = [
            (row, fingerprint)
            for row, fingerprint in zip(rows, fingerprints)
            if fingerprint in group
        ]
        representative = min((row for row, _ in members), key=id_order)
        yield from ((row, fingerprint, representative) for row, fingerprint in members)


@pytest.mark.parametrize("distance", [1, 4, 7])
def test_fingerprint_chains_and_dense_clusters_match_brute_force(table, distance):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits, positions=range(64)):
        return value ^ sum(2**bit for bit in rng.sample(positions, num_bits))

    fingerprints = [0, 2**63, 2**64 - 1]
    for _ in range(600):
        fingerprints.append(
            flip_random_bits(
                fingerprints[-1], rng.choice([distance, distance, distance + 1])
            )
        )
    fingerprints += [
        flip_random_bits(12345, rng.randint(0, 9), range(20, 64)) for _ in range(400)
    ]
    rows = [
        {"fingerprint": to_signed_int64(fingerprint)} for fingerprint in fingerprints
    ]
    fingerprints_df = table(rows, "prints", pa.schema({"fingerprint": pa.int64()}))

    clusters = defaultdict(set)
    for fingerprint, component in group_fingerprints(
        fingerprints_df, distance, posting_size=25
    ).collect():
        clusters[component].add(fingerprint % 2**64)
    expected = {group for group in components(fingerprints, distance) if len(group) > 1}
    assert set(map(frozenset, clusters.values())) == expected


def test_edge_case_documents_match_reference(odd):
    expected = [
        row
        | {
            "fingerprint": to_signed_int64(fingerprint),
            "component_id": representative["doc_id"],
        }
        for row, fingerprint, representative in with_cluster_representatives(
            edge_case_documents()
        )
    ]
    assert_same_rows(with_near_duplicate_clusters(odd), expected)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(table):
    representatives = {
        id(row): row
        for _, _, row in with_cluster_representatives(edge_case_documents())
    }
    assert_same_rows(
        drop_near_duplicates(table(edge_case_documents())), representatives.values()
    )


def test_sample_report_matches_reference(spark, sample):
    expected = [
        {
            "doc_id": row["doc_id"],
            "fingerprint": f"{fingerprint:016x}",
            "component_id": representative["doc_id"],
        }
        for row, fingerprint, representative in with_cluster_representatives(
            read_rows(sample.path)
        )
    ]
    assert_same_rows(jobs.near_copies(spark, sample.path), expected)
