"""Tests for periodic run detection against a brute-force search over all periods."""

import hashlib
import random
import re
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from tenderlake.llm import jobs
from tenderlake.llm.periodic_runs import remove_periodic_runs, with_periodic_runs
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    physical_plan,
    generate_text,
    read_rows,
    positions_to_spans,
)
from tests.support.tables import assert_same_rows


def brute_force_periodic_runs(text, min_words=24, min_repeats=3):
    words = (text or "").encode().split()
    word_ids = {word: i for i, word in enumerate(words)}
    symbols = np.array([word_ids[word] for word in words])
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        starts, ends = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        lengths = ends - starts + period
        for run_index in np.flatnonzero(
            lengths >= max(min_words, min_repeats * period)
        ):
            periods.setdefault(
                (int(starts[run_index]), int(lengths[run_index])), period
            )
    runs = sorted(
        (start, period, length) for (start, length), period in periods.items()
    )
    removed_indices = {
        i
        for start, period, length in runs
        for i in range(start + period, start + length)
    }
    return {
        "runs": [
            dict(start=start, length=length, period=period)
            for start, period, length in runs
        ],
        "collapsed_text": b" ".join(
            w for i, w in enumerate(words) if i not in removed_indices
        ).decode(),
    }


def expected_report_row(doc_id, text):
    runs, collapsed = brute_force_periodic_runs(text).values()
    top_run = max(
        runs, key=lambda run: Fraction(run["length"], run["period"]), default=None
    )
    serialized_runs = "".join(
        "{start},{length},{period}\n".format(**run) for run in runs
    )
    return (top_run or dict.fromkeys(("start", "length", "period"))) | {
        "doc_id": doc_id,
        "n_runs": len(runs),
        "exponent_milli": top_run and 1000 * top_run["length"] // top_run["period"],
        "runs_sha256": hashlib.sha256(serialized_runs.encode()).hexdigest(),
        "collapsed_sha256": hashlib.sha256(collapsed.encode()).hexdigest(),
    }


def periodic_texts():
    """Generate texts with nested, overlapping and adjacent runs."""
    rng = random.Random(0)
    texts = []
    fibonacci = ["a", "a b"]
    for _ in range(150):
        words = rng.choices("abc", k=rng.randint(1, 4))
        while len(words) < 200:
            words = (words * rng.randint(2, 9))[rng.randint(0, 1) :] + rng.choices(
                "abcd", k=2
            )
        texts.append(" ".join(words))
    for _ in range(13):
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    edge_cases = [
        "x " * 23,
        "x " * 24,
        "x X " * 12,
        "x " * 24 + "y " * 24,
        "x y\x0b\x0c" * 30,
    ]
    return (
        texts
        + fibonacci
        + edge_cases
        + [f"{generate_text(1, 9)} " * 3, (f"{generate_text(1, 9)} " * 3)[1:]]
    )


def test_all_short_texts_over_two_word_vocabulary(table):
    texts = [
        " ".join(words) for count in range(11) for words in product("ab", repeat=count)
    ]
    result = with_periodic_runs(
        table(make_documents(texts)), min_words=2, min_repeats=2
    )
    assert_same_rows(
        result,
        [
            row | brute_force_periodic_runs(row["text"], 2, 2)
            for row in make_documents(texts)
        ],
    )


@pytest.mark.parametrize("limits", [(24, 3), (1, 2)])
def test_nested_and_overlapping_runs(table, limits):
    rows = make_documents(periodic_texts())
    expected = [row | brute_force_periodic_runs(row["text"], *limits) for row in rows]
    assert_same_rows(with_periodic_runs(table(rows), *limits), expected)


def test_edge_case_documents_match_brute_force_without_shuffle(odd):
    result = with_periodic_runs(odd)
    assert_same_rows(
        result,
        [row | brute_force_periodic_runs(row["text"]) for row in edge_case_documents()],
    )
    assert "Exchange" not in physical_plan(result)


def test_removing_runs_preserves_remaining_whitespace(table):
    def reference_remove_runs(text):
        runs = [tuple(run.values()) for run in brute_force_periodic_runs(text)["runs"]]
        removed_indices = {
            i
            for start, length, period in runs
            for i in range(start + period, start + length)
        }
        words = re.findall(r"\s*\S+|\s+", text or "", re.ASCII)
        kept_text = "".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        return {
            "removed_words": positions_to_spans(removed_indices),
            "kept_text": text and kept_text,
        }

    poem = "Title\n\n" + "  la  di\tda\n" * 9 + "\nThe end \r\n"
    short_rows = [
        row for row in edge_case_documents() if len(row["text"] or "") < 10_000
    ]
    rows = make_documents([poem, *periodic_texts()]) + short_rows
    result = remove_periodic_runs(table(rows))
    assert (
        reference_remove_runs(poem)["kept_text"]
        == "Title\n\n  la  di\tda\n\nThe end \r\n"
    )
    assert_same_rows(result, [row | reference_remove_runs(row["text"]) for row in rows])
    assert "Exchange" not in physical_plan(result)


def test_removing_runs_handles_very_long_text_and_empty_table(table):
    text = "Start\n" + "a b\n" * 100_000 + " " * 200_000
    [result] = remove_periodic_runs(table(make_documents([text]))).collect()
    assert result.kept_text == "Start\na b\n" + " " * 200_000
    assert remove_periodic_runs(table([])).collect() == []


def test_very_long_runs_avoid_quadratic_time(table):
    text = "a " * 150_000 + "b " + "a " * 150_000 + "! " + "c d e " * 50_000
    result = with_periodic_runs(table(make_documents([text]))).first()
    assert result.runs == [
        (0, 150_000, 1),
        (150_001, 150_000, 1),
        (300_002, 150_000, 3),
    ]
    assert result.collapsed_text == "a b a ! c d e"


def test_handles_text_column_computed_by_nested_lambdas(table):
    nested_expr = "transform(array(split(text, ' ')), all -> transform(all, one -> all[0] || one))[0]"
    docs = table(make_documents(["a b " * 12])).selectExpr(
        f"array_join({nested_expr}, ' ') AS text"
    )
    assert with_periodic_runs(docs).first().collapsed_text == "aa ab a"


def test_report_matches_brute_force(table, sample):
    rows = read_rows(sample.path) + make_documents([None, *periodic_texts()])
    expected = [expected_report_row(row["doc_id"], row["text"]) for row in rows]
    assert_same_rows(jobs.run_report(table(rows)), expected)


def test_rejects_min_repeats_below_two(odd):
    with pytest.raises(ValueError, match="two periods"):
        with_periodic_runs(odd, min_repeats=1)
