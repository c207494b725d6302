"""Tests that line deduplication removes only repeat occurrences of three-line windows."""

from tenderlake.llm import jobs
from tenderlake.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    id_order,
    make_documents,
    edge_case_documents,
    read_rows,
    positions_to_spans,
)
from tests.support.tables import assert_same_rows


def reference_line_dedup(rows):
    """Return the rows with `removed_lines` and `kept_text`, scanning documents in id order."""
    seen_windows, results = set(), {}
    for row in sorted(rows, key=id_order):
        if (row["doc_id"], row["text"]) in results:
            continue
        lines = (row["text"] or "").split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        duplicate_positions = set()
        for start in range(len(nonblank_indices) - 2):
            window = tuple(
                lines[i].encode().strip() for i in nonblank_indices[start : start + 3]
            )
            duplicate_positions.update(
                range(start, start + 3) if window in seen_windows else ()
            )
            seen_windows.add(window)
        spans = [
            {
                "start": nonblank_indices[span["start"]],
                "end": nonblank_indices[span["end"] - 1] + 1,
            }
            for span in positions_to_spans(duplicate_positions)
        ]
        removed_indices = {
            i for span in spans for i in range(span["start"], span["end"])
        }
        kept_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[row["doc_id"], row["text"]] = spans, row["text"] and kept_text
    columns = ("removed_lines", "kept_text")
    return [
        row | dict(zip(columns, results[row["doc_id"], row["text"]])) for row in rows
    ]


def test_matches_hand_computed_cases(table):
    cases = {
        "a\nb\nc\nd": "a\nb\nc\nd",
        "x\na\nb\nc\nd\ny": "x\ny",
        "a\nb\nz\nc\nd": "a\nb\nz\nc\nd",
        "top\n\n a \r\n\nb\nc\n\nend": "top\n\n\nend",
        "p\nq\nr\ns\np\nq\nr": "p\nq\nr\ns",
        "b\nc\nd": "",
        "A\nB\nC": "A\nB\nC",
    }
    result = remove_repeated_lines(table(make_documents(cases)))
    assert dict(result.select("text", "kept_text").collect()) == cases


def test_edge_case_documents_match_reference(odd):
    assert_same_rows(
        remove_repeated_lines(odd), reference_line_dedup(edge_case_documents())
    )


def test_sample_report_matches_reference(spark, sample):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_lines": row["text"].count("\n") + 1,
            "n_removed": sum(
                span["end"] - span["start"] for span in row["removed_lines"]
            ),
            "n_spans": len(row["removed_lines"]),
            "text": row["kept_text"],
        }
        for row in reference_line_dedup(read_rows(sample.path))
    ]
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(jobs.deduplicated_lines(spark, sample.path), expected)
