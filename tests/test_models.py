"""Tests that evaluate the models on held-out tenders."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from math import isfinite, log
from pathlib import Path
from statistics import mean, median

import pytest

from tenderlake.plans import models
from tenderlake.plans.topics import cluster_tender_topics
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import MODEL_QUALITY, TENDERS, TOPICS
from tests.support.graphs import words
from tests.support.tables import Dataset, assert_same_rows, records

SPLIT_DATE = date(2024, 1, 1)
SCORE_COLUMNS = {
    models.classify_it_tenders: "it_score",
    models.estimate_tender_price: "estimated_price",
    models.predict_cancellation: "cancel_score",
    models.predict_it_buyers: "buy_score",
}


@pytest.fixture(scope="module")
def large(sample):
    """Return the largest dataset, the only one with enough rows to evaluate a model."""
    return Dataset(Path(sample.path).parent / "sf0.1")


def area_under_roc(rows, label_col, score_col):
    negatives = sorted(row[score_col] for row in rows if row[label_col] is False)
    positives = [row[score_col] for row in rows if row[label_col]]
    doubled_ranks = [
        bisect_left(negatives, x) + bisect_right(negatives, x) for x in positives
    ]
    return mean(doubled_ranks) / 2 / len(negatives)


def read_reported_metric(spark, output_dir):
    report = Lake(spark, output_dir).read(MODEL_QUALITY).first()
    assert Path(report.model_path, "metadata").exists()
    return pytest.approx(report.value, abs=0.005)


def test_it_classifier_meets_f1_threshold(spark, large, tmp_path):
    rows = models.classify_it_tenders(spark, large.path, tmp_path).collect()
    confusion_matrix = Counter((row.is_it, row.predicted_it) for row in rows)
    doubled_tp = 2 * confusion_matrix[True, True]
    f1 = doubled_tp / (
        doubled_tp + confusion_matrix[True, False] + confusion_matrix[False, True]
    )
    assert f1 >= 0.85 and f1 == read_reported_metric(spark, tmp_path)
    held_out_ids = [
        row["tender_id"]
        for row in large.rows(TENDERS)
        if (row["placement_date"] or SPLIT_DATE) >= SPLIT_DATE
        or set(row["okpd2_codes"] or ()) <= {None}
    ]
    assert sorted(row.tender_id for row in rows) == sorted(held_out_ids)


def test_price_model_beats_median_baseline(spark, large, tmp_path):
    rows = [
        row
        for row in models.estimate_tender_price(spark, large.path, tmp_path).collect()
        if row.price
    ]
    train_rows = [
        row
        for row in large.rows(TENDERS)
        if (row["placement_date"] or SPLIT_DATE) < SPLIT_DATE
    ]
    median_price = median(row["price"] for row in train_rows if row["price"])
    log_mae = mean(abs(log(row.estimated_price) - log(row.price)) for row in rows)
    assert log_mae <= 0.75 * mean(abs(log(median_price / row.price)) for row in rows)
    assert log_mae == read_reported_metric(spark, tmp_path)


def test_cancellation_model_meets_auc_threshold(spark, large, tmp_path):
    rows = models.predict_cancellation(spark, large.path, tmp_path).collect()
    auc = area_under_roc(rows, "was_cancelled", "cancel_score")
    assert auc >= 0.6 and auc == read_reported_metric(spark, tmp_path)


def test_it_buyer_model_meets_auc_threshold(spark, large, tmp_path):
    actual_df = models.predict_it_buyers(spark, large.path, tmp_path)
    auc = area_under_roc(actual_df.collect(), "bought_it", "buy_score")
    assert auc >= 0.65 and auc == read_reported_metric(spark, tmp_path)

    past = defaultdict(list)
    future = defaultdict(list)
    for row in large.rows(TENDERS):
        if (key := " ".join(words(row["customer_name"]))) and row["placement_date"]:
            is_it = any(
                (code or "").startswith("62.0") for code in row["okpd2_codes"] or ()
            )
            (past if row["placement_date"] < SPLIT_DATE else future)[key].append(is_it)
    columns = actual_df.columns[:-1]
    expected = [
        (key, len(flags), sum(flags), any(future[key])) for key, flags in past.items()
    ]
    assert_same_rows(
        actual_df.select(columns), [dict(zip(columns, row)) for row in expected]
    )


def test_topics_align_with_product_divisions(spark, large, tmp_path):
    tenders = {
        row["tender_id"]: row
        for row in large.rows(TENDERS)
        if words(row["tender_name"])
    }
    rows = cluster_tender_topics(spark, large.path, tmp_path).collect()
    assert sorted(row.tender_id for row in rows) == sorted(tenders)
    divisions = defaultdict(Counter)
    vocabulary = defaultdict(set)
    topics_by_name = defaultdict(set)
    for tender_id, topic, _ in rows:
        tokens = words(tenders[tender_id]["tender_name"])
        vocabulary[topic].update(tokens)
        topics_by_name[tuple(tokens)].add(topic)
        divisions[topic].update(
            [code[:2] for code in tenders[tender_id]["okpd2_codes"] or () if code][:1]
        )
    division_totals = sum(divisions.values(), Counter())
    majority_count = sum(
        max(counts.values(), default=0) for counts in divisions.values()
    )
    assert 10 <= len(vocabulary) and set(vocabulary) <= set(range(20))
    assert (
        majority_count - max(division_totals.values()) >= 0.05 * division_totals.total()
    )
    assert all(len(topics) == 1 for topics in topics_by_name.values())
    for topic, topic_words, size in Lake(spark, tmp_path).read(TOPICS).collect():
        assert (
            1 <= len(topic_words.split()) <= 5
            and set(topic_words.split()) <= vocabulary[topic]
        )
        assert size == sum(row[1:] == (topic, topic_words) for row in rows)


def test_clustering_handles_fewer_distinct_names_than_topics(spark, awkward):
    named_tenders = [row for row in awkward.rows(TENDERS) if words(row["tender_name"])]
    topics = [
        row.topic_id for row in cluster_tender_topics(spark, awkward.path).collect()
    ]
    assert len(topics) == len(named_tenders) and len(set(topics)) > 1


@pytest.mark.parametrize(
    "job, outcome",
    [
        (models.classify_it_tenders, {"okpd2_codes": ["62.01"]}),
        (models.estimate_tender_price, {"price": Decimal(7)}),
        (models.predict_cancellation, {"stage_id": 3, "updated_at": None}),
        (models.predict_it_buyers, {"okpd2_codes": None, "customer_name": "Лицей 1"}),
    ],
)
def test_future_labels_do_not_leak_into_scores(spark, awkward, tmp_path, job, outcome):
    modified_rows = [
        {**row, **outcome} if (row["placement_date"] or date.min) >= SPLIT_DATE else row
        for row in awkward.rows(TENDERS)
    ]
    results = [
        job(spark, data.path)
        for data in (awkward, Dataset.write(tmp_path, [(TENDERS, modified_rows)]))
    ]
    before, after = (
        records(df.select(df.columns[0], SCORE_COLUMNS[job])) for df in results
    )
    assert_same_rows(after, before)
    assert all(
        isfinite(row[SCORE_COLUMNS[job]]) and row[SCORE_COLUMNS[job]] >= 0
        for row in before
    )


@pytest.mark.parametrize("job", [*SCORE_COLUMNS, cluster_tender_topics])
def test_scores_are_finite_without_usable_training_data(spark, tmp_path, job):
    tenders = [
        {
            "tender_id": 1,
            "reg_number": "1",
            "placement_date": SPLIT_DATE,
            "tender_name": "Сайт",
        },
        {
            "tender_id": 2,
            "reg_number": "2",
            "placement_date": date(2023, 12, 1),
            "customer_name": "А",
        },
    ]
    rows = job(spark, Dataset.write(tmp_path, [(TENDERS, tenders)]).path).collect()
    assert rows and all(
        isfinite(row[SCORE_COLUMNS.get(job, "topic_id")]) for row in rows
    )
