"""Test that incremental token counts match a full encoding while re-encoding little of the text."""

import os
from functools import cache
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, replace, when
from tokenizers import Tokenizer

from tenderlake.llm import jobs, token_counts
from tenderlake.llm.token_counts import (
    CountedText,
    TokenCounter,
    apply_edits,
    with_token_counts,
)
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    generate_text,
    read_rows,
)
from tests.support.tables import assert_same_rows, records

# Characters that cover every way to merge or split pre-tokens: contractions, spaces, digits and symbols.
EDGE_CASE_TEXT = st.text("  \n\t '''slrev1é😀.", max_size=60)
EDITS = st.lists(
    st.tuples(st.integers(-2, 70), st.integers(-1, 25), EDGE_CASE_TEXT), max_size=6
)


@cache
def counter():
    rank_file = Path(os.environ["TOKENIZER_DIR"], token_counts.DEFAULT_VOCABULARY)
    return TokenCounter(rank_file.read_bytes())


@cache
def other_tokenizer():
    """Load the same vocabulary with Hugging Face tokenizers as an independent reference."""
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_count(text):
    return len(other_tokenizer().encode(text or "", add_special_tokens=False))


def apply_edit(text, start, length, replacement):
    start = max(start, 0)
    return text[:start] + replacement + text[start + max(length, 0) :]


def edits_to_column(edits):
    structs = ", ".join(
        f"struct({start}, {length}, {replacement!r})"
        for start, length, replacement in edits
    )
    data_type = "array<struct<start: int, length: int, replacement: string>>"
    return expr(f"array({structs})".replace("None", "null")).cast(data_type)


def test_random_edits_across_segment_boundaries(monkeypatch):
    monkeypatch.setattr(token_counts, "SEGMENT_PRE_TOKENS", 1)

    @settings(max_examples=1_500, deadline=None, database=None)
    @given(EDGE_CASE_TEXT, EDITS)
    def check(text, edits):
        tree = CountedText(counter(), text).tree
        for edit in edits:
            counted = CountedText(counter(), text, tree)
            counted.edit(*edit)
            text, tree = apply_edit(text, *edit), counted.tree
            assert (counted.text, counted.tokens.total) == (
                text,
                reference_token_count(text),
            )

    check()


def test_edit_in_long_text_reencodes_bounded_span():
    text = generate_text(1, 50_000)
    counted = CountedText(counter(), text, CountedText(counter(), text).tree)
    counted.edit(100_000, 5, "it's new")
    assert 0 < counted.encoded_chars < 600
    assert counted.tokens.total == reference_token_count(counted.text)


def test_ignores_stale_tree_from_text_of_same_length():
    stale_tree = CountedText(counter(), "kept as is").tree
    assert (
        CountedText(counter(), "q1z;x7#k9!", stale_tree).tokens.total
        == reference_token_count("q1z;x7#k9!")
        > 3
    )


def test_report_counts_tokens_before_and_after_edits(table):
    docs = table(make_documents([None, "kept as is"])).withColumn(
        "changes", edits_to_column([(4, 6, "!")])
    )
    report = jobs.build_token_report(docs, col("changes")).drop("reencoded_chars")
    assert sorted(report.collect()) == [(0, 0, 1), (1, 3, 2)]


def test_handles_edge_case_documents_and_edits(odd):
    edits = [
        (3, 2, " <|endoftext|>"),
        (None, 1, "x"),
        (10**9, None, "!"),
        (-4, 1, None),
    ]
    result = apply_edits(with_token_counts(odd), edits_to_column(edits))

    def build_expected_row(row):
        text = apply_edit(apply_edit(row["text"] or "", *edits[0]) + "!", 0, 1, "")
        return row | {"text": text, "n_tokens": reference_token_count(text)}

    assert_same_rows(
        result.drop("token_tree", "reencoded_chars"),
        map(build_expected_row, edge_case_documents()),
    )


def test_unedited_text_is_reencoded_only_if_tree_is_missing_or_stale(table):
    counted_df = with_token_counts(
        table(make_documents([None, "kept as is", "lost tree", "changed"]))
    )
    modified_df = counted_df.withColumns(
        {
            "token_tree": when(col("doc_id") != 2, col("token_tree")),
            "text": replace("text", lit("changed"), lit("a b")),
        }
    )
    result = apply_edits(
        modified_df, when(lit(False), edits_to_column([(0, 0, "")]))
    ).orderBy("doc_id")
    actual = [
        (row["text"], row["n_tokens"], row["reencoded_chars"])
        for row in records(result)
    ]
    assert actual == [
        (None, 0, 0),
        ("kept as is", 3, 0),
        ("lost tree", 2, 9),
        ("a b", 2, 3),
    ]


def test_counts_match_reference_on_sample(spark, sample):
    counted_df = with_token_counts(
        spark.read.parquet(f"{sample.path}/documents.parquet")
    )
    expected = [
        row | {"n_tokens": reference_token_count(row["text"])}
        for row in read_rows(sample.path)
    ]
    assert_same_rows(counted_df.drop("token_tree"), expected)
