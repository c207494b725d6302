"""Tests comparing customer identities, document groups and similar tenders to brute force."""

import re
from collections import Counter, defaultdict
from datetime import date

from tenderlake.plans import relations
from tenderlake.sources.schemas import RAW_TENDERS, TENDERS
from tests.support import files
from tests.support.graphs import best_similarities, components, words
from tests.support.tables import assert_same_rows


def test_customer_identities(spark, dataset):
    names = [(row["reg_number"], row["customer_name"]) for row in dataset.rows(TENDERS)]
    for row in dataset.rows(RAW_TENDERS):
        names += [
            (digits, row["customer"])
            for digits in re.findall("[0-9]+", row["reg_number"] or "")[:1]
        ]
    name_variants = defaultdict(set)
    for reg_number, name in names:
        if words(name):
            name_variants[reg_number].add(" ".join(words(name)))
    identities = components(name_variants.values())
    tender_counts = Counter(
        min(identities[min(keys)]) for keys in name_variants.values()
    )
    expected = [
        {
            "customer_key": key,
            "identity_key": min(keys),
            "spelling_count": len(keys),
            "tender_count": tender_counts[min(keys)],
        }
        for key, keys in identities.items()
    ]
    assert_same_rows(relations.customer_identities(spark, dataset.path), expected)


def test_shared_document_groups(spark, dataset):
    numbers_by_payload = defaultdict(set)
    for link in files.resolve_downloaded_links(dataset):
        if len(link["payload"]) >= 100:
            numbers_by_payload[link["payload"]].add(link["reg_number"])
    linked_numbers = [
        numbers for numbers in numbers_by_payload.values() if 2 <= len(numbers) <= 20
    ]
    expected = [
        {
            "reg_number": reg_number,
            "group_number": min(group),
            "group_size": len(group),
            "shared_files": sum(reg_number in numbers for numbers in linked_numbers),
        }
        for reg_number, group in components(linked_numbers).items()
    ]
    assert_same_rows(relations.shared_document_groups(spark, dataset.path), expected)


def test_open_tenders_match_most_similar_completed_tender(spark, dataset):
    tenders = {row["tender_id"]: row for row in dataset.rows(TENDERS)}
    names = {
        key: (key, row["reg_number"], words(row["tender_name"]))
        for key, row in tenders.items()
    }
    open_tenders = [
        names[key]
        for key, row in tenders.items()
        if row["stage_id"] == 1 and (row["end_date"] or date.min) >= date(2024, 3, 31)
    ]
    completed_tenders = [
        names[key] for key, row in tenders.items() if row["stage_id"] == 2
    ]
    actual = relations.similar_completed_tenders(spark, dataset.path).collect()
    expected = best_similarities(open_tenders, completed_tenders, 0.6)
    assert expected
    assert sorted((row.tender_id, row.name_similarity) for row in actual) == sorted(
        expected.items()
    )
    for key, match_key, similarity, price in actual:
        assert (tenders[match_key]["stage_id"], tenders[match_key]["price"]) == (
            2,
            price,
        )
        assert best_similarities([names[key]], [names[match_key]], 0.6) == {
            key: similarity
        }
