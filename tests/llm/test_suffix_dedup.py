"""Test that substring deduplication removes exactly the bytes covered by repeated windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderlake.llm import jobs, suffix_dedup
from tenderlake.llm.suffix_dedup import (
    remove_repeated_strings,
    find_repeated_suffixes,
    with_repeated_passages,
)
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    read_rows,
    positions_to_spans,
)
from tests.support.tables import assert_same_rows


def reference_suffix_dedup(rows, threshold):
    """Yield each row with its removed spans and kept bytes, computed by counting every window."""

    def hash_windows(text):
        return (
            hash(text[pos : pos + threshold])
            for pos in range(len(text) - threshold + 1)
        )

    texts = [(row["text"] or "").encode() for row in rows]
    counts = Counter(window for text in texts for window in hash_windows(text))
    for row, text in zip(rows, texts):
        starts = positions_to_spans(
            {pos for pos, window in enumerate(hash_windows(text)) if counts[window] > 1}
        )
        removed = {
            pos
            for span in starts
            for pos in range(span["start"], span["end"] + threshold - 1)
        }
        kept_bytes = bytes(byte for pos, byte in enumerate(text) if pos not in removed)
        yield row | {
            "removed_bytes": positions_to_spans(removed),
            "kept_bytes": kept_bytes,
        }


def repeated_words(rows, threshold):
    """For each row, yield the word positions covered by a window that occurs more than once."""

    def hash_windows(words):
        return [
            hash(words[pos : pos + threshold])
            for pos in range(len(words) - threshold + 1)
        ]

    doc_hashes = [
        hash_windows(tuple((row["text"] or "").encode().split())) for row in rows
    ]
    counts = Counter(window for hashes in doc_hashes for window in hashes)
    for hashes in doc_hashes:
        starts = positions_to_spans(
            {pos for pos, window in enumerate(hashes) if counts[window] > 1}
        )
        yield {
            pos
            for span in starts
            for pos in range(span["start"], span["end"] + threshold - 1)
        }


@settings(deadline=None, database=None)
@given(st.text("ab\0", max_size=80), st.integers(1, 20))
def test_finds_repeated_windows_in_sorted_order(text, depth):
    data = text.encode()
    windows = [data[pos : pos + depth] for pos in range(len(data) - depth + 1)]
    actual = find_repeated_suffixes(data, np.arange(len(windows)), depth)
    assert sorted(actual) == [
        pos for pos, window in enumerate(windows) if windows.count(window) > 1
    ]
    assert [windows[pos] for pos in actual] == sorted(windows[pos] for pos in actual)


def test_matches_hand_computed_cases(table):
    cases = {
        "<abcde>": "<>",
        "[abcde]": "[]",
        "(abcd)": "(abcd)",
        "1zzzzzz2": "12",
        "3yyyyy4": "3yyyyy4",
        "5wxyzé": "5�",
        "6wxyzè": "6�",
    }
    result = remove_repeated_strings(table(make_documents(cases)), threshold=5)
    assert dict(result.select("text", "kept_text").collect()) == cases


def test_edge_case_documents_with_oversized_buckets(odd):
    result = remove_repeated_strings(odd, max_bucket_runs=3).drop("kept_text")
    assert_same_rows(result, reference_suffix_dedup(edge_case_documents(), 400))


@pytest.mark.parametrize("threshold", [1, 13])
def test_highly_repetitive_two_letter_texts(table, threshold):
    rng = random.Random(threshold)
    rows = make_documents(
        ["".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(60)] + ["c"]
    )
    result = remove_repeated_strings(table(rows), threshold, max_bucket_runs=20).drop(
        "kept_text"
    )
    assert_same_rows(result, reference_suffix_dedup(rows, threshold))


@pytest.mark.usefixtures("no_broadcasts")
def test_filters_unique_runs_before_shared_anchor_join(table, monkeypatch):
    original_join = suffix_dedup.broadcast_or_salted_join
    match_rates = []

    def join_spy(runs, *args, **kwargs):
        joined = original_join(runs, *args, **kwargs)
        match_rates.append(joined.count() / runs.count())
        return joined

    rng = random.Random(0)
    texts = [rng.randbytes(2_000).hex() for _ in range(50)]
    rows = make_documents([*texts, texts[0]])
    monkeypatch.setattr(suffix_dedup, "broadcast_or_salted_join", join_spy)
    assert_same_rows(
        remove_repeated_strings(table(rows)).drop("kept_text"),
        reference_suffix_dedup(rows, 400),
    )
    assert min(match_rates) > 0.9


def test_finds_repeated_passages_in_edge_case_documents(table):
    rows = edge_case_documents()
    spans = [
        {"repeated_words": positions_to_spans(positions)}
        for positions in repeated_words(rows, 51)
    ]
    assert_same_rows(
        with_repeated_passages(table(rows)),
        [row | row_spans for row, row_spans in zip(rows, spans)],
    )


def test_report_matches_reference_on_sample(spark, sample):
    rows = read_rows(sample.path)
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len(row["text"].encode()),
            "n_removed": len(row["text"].encode()) - len(row["kept_bytes"]),
            "n_spans": len(row["removed_bytes"]),
            "kept_sha256": hashlib.sha256(row["kept_bytes"]).hexdigest(),
            "text": row["kept_bytes"].decode(errors="replace"),
            "n_repeated_words": len(word_positions),
            "has_repeats": bool(word_positions or row["removed_bytes"]),
        }
        for row, word_positions in zip(
            reference_suffix_dedup(rows, 400), repeated_words(rows, 51)
        )
    ]
    assert_same_rows(jobs.repeated_strings(spark, sample.path), expected)
