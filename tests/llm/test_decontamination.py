"""Tests for finding exact benchmark matches and removing the passages or contaminated documents."""

import re
from collections import defaultdict

from pyspark.sql.functions import length, transform

from tenderlake.llm import decontamination, jobs, jobs_sql
from tenderlake.llm.decontamination import drop_contaminated, remove_benchmark_passages
from tests.llm.corpus import (
    ascii_lower,
    make_documents,
    edge_case_benchmark,
    edge_case_documents,
    positions_to_spans,
)
from tests.support.tables import assert_same_rows


def split_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def reference_contamination(rows, items):
    """Yield each row's matching word spans and benchmark item ids by brute-force n-gram lookup."""
    ids_by_ngram = defaultdict(set)
    for item in items:
        words = split_words(item["text"])
        for start in range(max(len(words) - 9, bool(words))):
            ids_by_ngram[words[start : start + 10]].add(item["item_id"])
    for row in rows:
        words = split_words(row["text"])
        hit_positions = set()
        item_ids = set()
        for ngram_size in {len(ngram) for ngram in ids_by_ngram}:
            for start in range(len(words) - ngram_size + 1):
                if matched_ids := ids_by_ngram.get(words[start : start + ngram_size]):
                    hit_positions.update(range(start, start + ngram_size))
                    item_ids |= matched_ids
        yield {
            "hit_words": positions_to_spans(hit_positions),
            "item_ids": sorted(item_ids - {None}),
        }


def test_removes_benchmark_passages(table):
    items = [
        {"item_id": 1, "text": "Two, three, FOUR, five"},
        {"item_id": 2, "text": "Été"},
    ]
    cases = {
        "... one two-three  four! six": "... one six",
        "two three four five": "",
        "two three five": "two three five",
        "Été, été et ÉTé": "été et ",
        "two three fourteen": "two three fourteen",
        None: None,
    }
    result = remove_benchmark_passages(
        table(make_documents(cases)), table(items, "benchmark"), 3
    )
    assert dict(result.select("text", "kept_text").collect()) == cases


def test_edge_cases_match_reference_when_benchmark_exceeds_broadcast_limit(odd, table):
    rows = edge_case_documents()
    benchmark = table(edge_case_benchmark(), "benchmark")
    expected = list(zip(rows, reference_contamination(rows, edge_case_benchmark())))
    result = remove_benchmark_passages(odd, benchmark, max_broadcast_hashes=70)
    assert_same_rows(result.drop("kept_text"), [row | hits for row, hits in expected])
    clean_rows = [row for row, hits in expected if not hits["hit_words"]]
    assert_same_rows(drop_contaminated(odd, benchmark), clean_rows)


def test_hash_collision_is_not_a_match(table, monkeypatch):
    monkeypatch.setattr(
        decontamination, "_word_hashes", lambda words: transform(words, length)
    )
    rows = make_documents(["abc de", "xyz uv"])
    items = [{"item_id": 1, "text": "abc de"}]
    assert_same_rows(
        drop_contaminated(table(rows), table(items, "benchmark")), rows[1:]
    )


def test_drop_contaminated_does_not_collect_items_sharing_a_prompt(
    table, written_plans
):
    prompt = "Read the question below and answer it with a single word"
    items = [
        {"item_id": item_id, "text": f"{prompt}: {item_id}?"} for item_id in range(300)
    ]
    rows = make_documents([f"{prompt}. " * 20, prompt.replace("answer", "ignore")])
    assert_same_rows(
        drop_contaminated(table(rows), table(items, "benchmark")), rows[1:]
    )
    assert written_plans and not any("collect_" in plan for plan in written_plans)


def test_empty_benchmark_drops_nothing(odd, table):
    assert_same_rows(
        drop_contaminated(odd, table([], "benchmark")), edge_case_documents()
    )


def test_overlap_report_matches_reference_sql_on_sample_data(spark, sample):
    expected = sample.sql(jobs_sql.BENCHMARK_OVERLAP)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(jobs.benchmark_overlap(spark, sample.path), expected)


def test_overlap_report_does_not_shuffle_text_with_broadcasts_disabled(
    spark, odd, odd_folder, capsys
):
    jobs.benchmark_overlap(spark, odd_folder).explain("formatted")
    exchange_inputs = re.findall(r"Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and "text#" not in "".join(exchange_inputs)
