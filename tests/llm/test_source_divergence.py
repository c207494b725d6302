"""Test the source audit against a Python reference and the skyband against its definition."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tenderlake.llm import jobs, source_divergence
from tenderlake.llm.source_divergence import (
    audit_sources,
    count_terms,
    skyband,
    source_distances,
)
from tests.llm.corpus import ascii_lower, document, edge_case_documents, read_rows
from tests.support.tables import assert_same_rows, pick, settings

SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}


def smoothed_frequencies(counts, vocabulary):
    total = sum(counts[term] for term in vocabulary) + 2 * len(vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}


def divergence_term(p, q):
    return (p - q) ** 2 // (p + q)


def reference_divergence(rows, min_documents=10, top=10):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_counts = defaultdict(Counter)
    audit = []
    for row in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(row["text"]))
        counts[row["lang"] or ""][row["source"] or ""].update(terms)
        doc_counts[row["lang"] or ""].update(set(terms))
    for lang, sources in counts.items():
        vocabulary = [
            term for term, count in doc_counts[lang].items() if count >= min_documents
        ]
        lang_freqs = smoothed_frequencies(sum(sources.values(), Counter()), vocabulary)
        source_freqs = {
            source: smoothed_frequencies(term_counts, vocabulary)
            for source, term_counts in sources.items()
        }
        for source, p in source_freqs.items():
            distances = {
                other: sum(divergence_term(p[term], q[term]) for term in vocabulary)
                for other, q in source_freqs.items()
                if other != source
            }
            terms = {
                term: divergence_term(p[term], lang_freqs[term])
                for term in vocabulary
                if sources[source][term] and p[term] > lang_freqs[term]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", terms, top),
            ):
                items = sorted(values, key=lambda item: (-values[item], item.encode()))[
                    :limit
                ]
                group = {"lang": lang, "source": source, "part": part}
                audit += [
                    group | {"item": item, "value": values[item], "rank": rank}
                    for rank, item in enumerate(items, 1)
                ]
    return audit


def test_report_matches_reference_on_sample(spark, sample):
    report = jobs.source_audit(spark, sample.path)
    assert report.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_same_rows(report, reference_divergence(read_rows(sample.path)))


def test_edge_case_documents_match_reference_in_small_batches(spark, odd):
    with settings(spark, SMALL_BATCHES):
        assert_same_rows(
            audit_sources(odd, 3, 4), reference_divergence(edge_case_documents(), 3, 4)
        )


def test_partial_aggregation_emits_common_term_once_and_preserves_rare_terms():
    rng = random.Random(0)
    rare_terms = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(2_000)]
    texts = [
        "",
        *(" ".join(["the", "the", *rare_terms[i::100]]) for i in range(100)),
        " ",
    ]
    batches = [
        pa.record_batch({"lang": ["en"], "source": ["web"], "text": [text.encode()]})
        for text in texts
    ]
    emitted = pa.Table.from_batches(
        source_divergence._count_partition_terms(batches, most_held=50)
    ).to_pylist()
    counts, doc_counts = Counter(), Counter()
    for row in emitted:
        counts[row["term"].decode()] += row["count"]
        doc_counts[row["term"].decode()] += row["documents"]
    assert counts == Counter(" ".join(texts).split())
    assert doc_counts == Counter(term for text in texts for term in set(text.split()))
    assert [row["count"] for row in emitted if row["term"] == b"the"] == [200]
    assert len(emitted) > len(counts)
    assert sum(map(len, source_divergence._count_partition_terms(batches[:1]))) == 0


def test_tiled_distances_match_reference(odd):
    tiled_df = source_distances(count_terms(odd, 2), tile_terms=300, tile_sources=1)
    expected = [
        row
        for row in reference_divergence(edge_case_documents(), 2)
        if row["part"] == "pair"
    ]
    assert_same_rows(tiled_df, [pick(row, *tiled_df.columns) for row in expected])


def test_handles_ties_and_sources_or_languages_without_terms(table):
    tied_text = "zz ～ 😀 É é " + " ".join("abcdefgh")
    rows = [document(1, tied_text, "many")] * 10 + [
        document(2, "Other1other " * 30, "few")
    ] * 10
    rows += [document(3, "123", "silent"), document(4, None, None), document(5, "", "")]
    rows += [document(6, "rare", source, "xx") for source in "ab"] + [
        document(7, "a", "c", "yy")
    ]
    expected = reference_divergence(rows, top=12)
    assert [row["item"] for row in expected if row["source"] == "many"][-3:] == [
        "É",
        "é",
        "～",
    ]
    assert [row["value"] for row in expected if row["lang"] == "xx"] == [0, 0]
    assert_same_rows(audit_sources(table(rows), top=12), expected)


@pytest.mark.parametrize("depth, options", [(1, {}), (4, SMALL_BATCHES)])
def test_skyband_matches_brute_force_dominance_count(spark, depth, options):
    rng = random.Random(depth)
    rows = [
        ("en", source, f"{number}".encode(), rng.randint(1, 12), rng.randint(1, 40))
        for source in "ab"
        for number in range(700)
    ]

    def dominates(left, right):
        is_earlier = left[1] == right[1] and left[2] < right[2]
        return is_earlier and left[3] >= right[3] and left[4] <= right[4]

    expected = [
        row for row in rows if sum(dominates(other, row) for other in rows) < depth
    ]
    df = spark.createDataFrame(rows, ["lang", "source", "term", "count", "lang_count"])
    with settings(spark, options):
        assert sorted(skyband(df.coalesce(1), depth).collect()) == sorted(expected)
    assert len(expected) < len(rows) / 5


def test_shares_are_exact_beyond_64_bits(spark):
    count = 7 * 10**12 + 1
    total = 21 * 10**12
    terms = 10**9
    df = spark.createDataFrame(
        [(count, total, terms)], "count long, total long, terms long"
    )
    [share] = df.select(source_divergence._smoothed_share("count", "total")).first()
    assert share == 1 + 10**9 * (count + 2) // (total + 2 * terms)
