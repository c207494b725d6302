"""Tests for the grouped prefix join against a brute-force, all-pairs Jaccard comparison."""

import random
from itertools import combinations

import pytest

from tenderlake.llm import jaccard_join, jobs
from tenderlake.llm.jaccard_join import drop_jaccard_duplicates, with_jaccard_clusters
from tests.llm.corpus import (
    id_order,
    make_documents,
    edge_case_documents,
    generate_text,
    read_rows,
)
from tests.support.tables import assert_same_rows, pick


def shingles(text, width):
    words = (text or "").encode().lower().split()
    count = max(len(words) - width + 1, bool(words))
    return frozenset(tuple(words[i : i + width]) for i in range(count))


def brute_force_jaccard_join(rows, width=4, percent=85):
    """Return the rows with their expected join columns, and each component's representative row."""
    docs = {(row["doc_id"], row["text"]): row for row in rows}
    shingle_sets = {doc: shingles(doc[1], width) for doc in docs}
    components = {doc: {doc} for doc in docs}
    link_counts = dict.fromkeys(docs, 0)
    for left, right in combinations(docs, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            if right not in components[left]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    representatives = {
        doc: min(map(docs.get, components[doc]), key=id_order) for doc in docs
    }
    added_columns = {
        doc: dict(
            n_shingles=len(shingle_sets[doc]),
            component_id=representative["doc_id"],
            n_links=link_counts[doc],
        )
        for doc, representative in representatives.items()
    }
    representative_rows = [
        row for doc, row in docs.items() if representatives[doc] is row
    ]
    return [
        row | added_columns[row["doc_id"], row["text"]] for row in rows
    ], representative_rows


def assert_matches_brute_force(actual, rows, *join_args):
    assert_same_rows(
        actual,
        [
            pick(row, *actual.columns)
            for row in brute_force_jaccard_join(rows, *join_args)[0]
        ],
    )


def near_duplicate_texts():
    """Generate clusters of randomly edited texts with similarities above and below the thresholds."""
    rng = random.Random(0)
    texts = []
    footers = ["", f" {generate_text('footer', 25)}"]
    for cluster_id in range(10):
        variants = [generate_text(cluster_id, rng.randint(20, 150)).split()]
        for _ in range(30):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 3)):
                i = rng.randrange(len(words))
                words[i : i + rng.randint(0, 2)] = rng.choices(
                    "xyz", k=rng.randint(0, 2)
                )
            variants.append(words)
        texts += [" ".join(words) + rng.choice(footers) for words in variants]
    return texts


def test_sample_report_matches_brute_force(spark, sample):
    assert_matches_brute_force(
        jobs.similar_documents(spark, sample.path), read_rows(sample.path)
    )


def test_edge_case_documents_in_small_batches_match_brute_force(odd):
    assert_matches_brute_force(
        with_jaccard_clusters(odd, 4, 85, batch_bytes=20_000), edge_case_documents()
    )


@pytest.mark.parametrize(
    "width, percent, count_links",
    [(4, 85, False), (5, 80, True), (1, 50, True), (2, 100, False)],
)
def test_near_duplicate_clusters_match_brute_force(table, width, percent, count_links):
    rows = make_documents(near_duplicate_texts())
    result = with_jaccard_clusters(
        table(rows), width, percent, count_links, batch_bytes=50_000
    )
    assert ("n_links" in result.columns) == count_links
    assert_matches_brute_force(result, rows, width, percent)


def test_threshold_is_inclusive_and_unique_words_lower_similarity(table):
    def make_words(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    texts = [
        make_words("a", 20),
        make_words("a", 17),
        make_words("b", 100),
        make_words("b", 84),
    ]
    texts += [
        f"{make_words('c', 18)} {make_words(unique_prefix, 2)}"
        for unique_prefix in "de"
    ]
    result = with_jaccard_clusters(table(make_documents(texts)), 1, 85).orderBy(
        "doc_id"
    )
    assert [row.component_id for row in result.collect()] == [0, 0, 2, 3, 4, 5]


def test_large_cluster_avoids_all_pairs_verification(table, monkeypatch):
    base_words = generate_text("base", 200).split()
    rng = random.Random(0)
    original_verify = jaccard_join._verified
    pair_counts = []
    deletions = [rng.sample(range(len(base_words)), 2) for _ in range(1_500)]
    texts = [
        " ".join(word for i, word in enumerate(base_words) if i not in deleted)
        for deleted in [[], *deletions]
    ]

    def count_and_verify(pairs, **options):
        pair_counts.append(pairs.count())
        return original_verify(pairs, **options)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    result = with_jaccard_clusters(table(make_documents(texts)), 4, 85)
    assert result.select("component_id").distinct().collect() == [(0,)]
    assert sum(pair_counts) < 10 * len(texts)


def test_drop_jaccard_duplicates_keeps_one_row_per_component(table):
    assert_same_rows(
        drop_jaccard_duplicates(table(edge_case_documents())),
        brute_force_jaccard_join(edge_case_documents(), 5, 80)[1],
    )
