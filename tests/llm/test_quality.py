"""Tests for classifier accuracy on held-out documents and for per-site quality priors."""

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tenderlake.llm.quality import (
    Site,
    drop_low_quality,
    estimate_prior_strength,
    with_quality_score,
)
from tenderlake.llm.text_classifier import fit_classifier
from tests.llm.corpus import (
    document,
    make_documents,
    edge_case_documents,
    generate_text,
    read_rows,
)
from tests.support.tables import assert_same_rows, records

LABELS = pa.schema({"doc_id": pa.int64(), "good": pa.bool_()})


class StubClassifier:
    """Classifier stub that parses each text as its numeric evidence value."""

    good_rate = 0.5

    def evidence(self, spark, text):
        return text.cast("double")


def make_source_site():
    return Site(col("source"), col("lang"))


def test_classifier_accuracy_on_held_out_documents(spark, table):
    # Smaller datasets would leave only a dozen toxic documents for evaluation.
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = {
        row["doc_id"]: (row["quality"], row["toxic"])
        for row in read_rows(folder, "labels")
    }
    train_labels = [
        {"doc_id": doc_id, "good": flags == (1, 0)}
        for doc_id, flags in labels.items()
        if doc_id % 3
    ]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    classifier = fit_classifier(docs, table(train_labels, "labels", LABELS))
    kept_by_id = dict(
        with_quality_score(docs, classifier, make_source_site())
        .select("doc_id", "kept")
        .collect()
    )

    def compute_keep_rate(quality, toxic):
        held_out_ids = [
            doc_id
            for doc_id in labels
            if doc_id % 3 == 0 and labels[doc_id] == (quality, toxic)
        ]
        return np.mean([kept_by_id[doc_id] for doc_id in held_out_ids])

    assert compute_keep_rate(quality=1, toxic=0) > 0.995
    assert compute_keep_rate(quality=0, toxic=0) < 0.1
    assert compute_keep_rate(quality=1, toxic=1) < 0.1


def test_near_duplicates_of_bad_document_add_no_markers(table):
    bad_texts = [f"{generate_text(i, 40)} ugh" for i in range(20)]
    bad_texts += [f"{generate_text('copied', 200)} {i}" for i in range(30)]
    rows = make_documents(
        bad_texts + [generate_text(f"good {i}", 40) for i in range(150)]
    )
    labels = [
        {"doc_id": row["doc_id"], "good": row["text"] not in bad_texts} for row in rows
    ]
    assert list(
        fit_classifier(table(rows), table(labels, "labels", LABELS)).markers
    ) == [b"ugh"]


def test_examples_concatenated_from_others_still_contribute_markers(table):
    good_texts = [generate_text(i, 25) for i in range(160)]
    bad_texts = [" ".join([*good_texts[start::10], "ugh"]) for start in range(10)]
    rows = make_documents(good_texts + bad_texts)
    labels = [
        {"doc_id": row["doc_id"], "good": row["text"] not in bad_texts} for row in rows
    ]
    assert (
        b"ugh" in fit_classifier(table(rows), table(labels, "labels", LABELS)).markers
    )


def test_rare_markers_reject_documents_only_in_combination(table):
    # Each synthetic toxic word appears in too few examples to be a reliable marker on its own.
    def make_text(seed, toxic_count):
        toxic_words = [f"{(seed + 7 * step) % 40}ugh" for step in range(toxic_count)]
        benign_words = [
            f"{(seed + 7 * step) % 40}hug" for step in range(toxic_count, 4)
        ]
        return " ".join([generate_text(seed, 60), *toxic_words, *benign_words])

    toxic_counts = [4] * 60 + [1] * 7 + [0] * 233 + [4, 1] * 20
    rows = make_documents(map(make_text, range(len(toxic_counts)), toxic_counts))
    labels = [
        {"doc_id": doc_id, "good": toxic_counts[doc_id] < 4} for doc_id in range(300)
    ]
    classifier = fit_classifier(table(rows), table(labels, "labels", LABELS))
    filtered = drop_low_quality(table(rows[300:]), classifier, make_source_site())
    assert_same_rows(filtered, rows[301::2])


def test_site_influence_grows_with_document_count(table):
    sites = {
        ("good.example", path): ["6"] * 60 for path in ("news", "blog", "shop", "help")
    }
    sites |= {("spam.example", path): ["-6"] * 60 for _, path in sites}
    sites |= {
        ("mixed.example", "news"): ["6"] * 40,
        ("mixed.example", "ads"): ["-6"] * 40,
    }
    sites |= {("spam.example", "new"): [], ("new.example", "news"): []}
    sites |= {("young.example", ""): ["-6"]}
    texts = [
        (*site, text)
        for site, site_texts in sites.items()
        for text in ["0", *site_texts]
    ]
    texts.append(("spam.example", "news", "12"))
    rows = [document(doc_id, text, *site) for doc_id, (*site, text) in enumerate(texts)]
    scored = records(
        with_quality_score(table(rows), StubClassifier(), make_source_site())
    )

    neutral_scores = {
        (row["source"], row["lang"]): row["score"]
        for row in scored
        if row["text"] == "0"
    }
    assert (
        neutral_scores["good.example", "news"] > 0.95
        and neutral_scores["spam.example", "news"] < 0.05
    )
    assert (
        neutral_scores["mixed.example", "news"] > 0.9
        and neutral_scores["mixed.example", "ads"] < 0.1
    )
    assert neutral_scores["spam.example", "new"] < 0.1
    assert neutral_scores["new.example", "news"] == pytest.approx(0.5, abs=0.01)
    assert 0.25 < neutral_scores["young.example", ""] < 0.45
    assert all(row["kept"] for row in scored if row["text"] == "12")


def strength_by_variance(counts, good_counts, group_ids, rate):
    sum_squares = dof = effective_count = 0
    for group_id in set(group_ids):
        count = counts[group_ids == group_id]
        good = good_counts[group_ids == group_id]
        sum_squares += (count * (good / count - good.sum() / count.sum()) ** 2).sum()
        dof = dof + len(count) - 1
        effective_count = effective_count + count.sum() - count @ count / count.sum()
    return max((effective_count - dof) / (sum_squares / rate / (1 - rate) - dof) - 1, 2)


def test_rates_and_scores_match_reference(table):
    rng = np.random.default_rng(0)
    path_ids = np.repeat(np.arange(36), rng.integers(1, 40, 36))
    host_ids = np.arange(36) // 3
    evidence = rng.normal(rng.normal(rng.normal(0, 1, 12)[host_ids], 2)[path_ids], 4)
    text_probs = 1 / (1 + np.exp(-evidence))
    counts = np.bincount(path_ids)
    good_counts = np.bincount(path_ids, text_probs)
    corpus_rate = (good_counts.sum() + 1) / (counts.sum() + 2)
    host_strength = strength_by_variance(counts, good_counts, host_ids, corpus_rate)
    path_weights = 1 / (1 / counts + 1 / host_strength)
    host_totals = np.bincount(host_ids, path_weights), np.bincount(
        host_ids, path_weights * good_counts / counts
    )
    corpus_strength = strength_by_variance(*host_totals, np.zeros(12), corpus_rate)

    rows, expected = [], []
    for doc_id, path_id in enumerate(path_ids):
        is_sibling = (host_ids == host_ids[path_id]) & (np.arange(36) != path_id)
        weights = [*path_weights[is_sibling], corpus_strength]
        rates = [*(good_counts / counts)[is_sibling], corpus_rate]
        host_rate = np.average(rates, weights=weights)
        prior_weight = 1 / (1 / sum(weights) + 1 / host_strength)
        path_rate = (
            good_counts[path_id] - text_probs[doc_id] + prior_weight * host_rate
        ) / (counts[path_id] - 1 + prior_weight)
        odds = path_rate / (1 - path_rate) * np.exp(evidence[doc_id])
        metrics = {
            "host_rate": host_rate,
            "path_rate": path_rate,
            "score": odds / (1 + odds),
        }
        expected.append({"doc_id": doc_id} | metrics)
        rows.append(
            document(
                doc_id, str(evidence[doc_id]), str(host_ids[path_id]), str(path_id)
            )
        )
    scored = with_quality_score(table(rows), StubClassifier(), make_source_site())
    assert_same_rows(scored.select(*expected[0]), expected)


@pytest.mark.parametrize("strength", [10, 100])
def test_recovers_prior_strength_from_simulated_sites(spark, strength):
    rng = np.random.default_rng(strength)
    counts = rng.integers(1, 200, 3_000)
    good_counts = rng.binomial(
        counts, rng.beta(0.7 * strength, 0.3 * strength, len(counts))
    )
    sites = spark.createDataFrame(
        pa.table({"count": counts, "good": good_counts.astype(float)})
    )
    assert estimate_prior_strength(sites, [], 0.7) == pytest.approx(strength, rel=0.15)


def test_parses_host_and_path_from_url(spark):
    expected = {
        "https://WWW.Example.org/en/7?page=2": ("example.org", "en"),
        "http://example.org/7.html": ("example.org", ""),
        "not a url": (None, None),
        None: (None, None),
    }
    site = Site.of_url(col("url"))
    urls = spark.createDataFrame(pa.table({"url": list(expected)})).select(
        "url", site.host, site.path
    )
    assert {url: (host, path) for url, host, path in urls.collect()} == expected


def test_handles_edge_case_documents_and_labels(odd, table):
    rng = random.Random(0)
    rows = edge_case_documents()
    labels = [
        {"doc_id": row["doc_id"], "good": len(row["text"] or "") > 20} for row in rows
    ]
    labels += [
        {"doc_id": rng.choice(rows)["doc_id"], "good": label} for label in (None, False)
    ]
    labels.append({"doc_id": 99_999, "good": False})
    classifier = fit_classifier(odd, table(labels, "labels", LABELS), max_examples=100)
    assert round(classifier.good_rate * (100 + 3), 6).is_integer()

    scored = records(with_quality_score(odd, classifier, make_source_site()))
    assert_same_rows(
        [{name: row[name] for name in odd.columns} for row in scored], rows
    )
    assert all(
        0 <= row["score"] <= 1 and math.isfinite(row["evidence"]) for row in scored
    )
    assert not any(
        row["score"] or row["kept"] for row in scored if not (row["text"] or "").strip()
    )


def test_keeps_all_nonblank_documents_without_labels(table):
    docs = table(edge_case_documents())
    filtered = drop_low_quality(
        docs, fit_classifier(docs, table([], "labels", LABELS)), make_source_site()
    )
    assert_same_rows(
        filtered, [row for row in edge_case_documents() if (row["text"] or "").strip()]
    )
