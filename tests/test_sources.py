"""Tests for importing and listing source files."""

import hashlib
import json
from datetime import date

import pytest

from tenderlake.plans import imports
from tenderlake.sources.files import list_files
from tenderlake.sources.lake import Lake
from tenderlake.sources.objects import ObjectStore
from tenderlake.sources.schemas import (
    DAMAGED_LINES,
    DOCUMENTS,
    LAWS,
    SAVED_PAGES,
    TENDERS,
)
from tests.support.tables import assert_same_rows


def test_import_page_files_preserves_content(spark, tmp_path):
    pages = {
        1: "<p>Привет\xa0\r\n\N{GRINNING FACE}\n",
        2: "",
        3: "<p>same",
        4: "<p>same",
    }
    for fetch_id, html in pages.items():
        page_dir = tmp_path.joinpath(
            "saved pages", *["_deeper"] * fetch_id, f"2024-01-0{fetch_id}"
        )
        page_dir.mkdir(parents=True)
        (page_dir / f"{fetch_id}.html").write_bytes(html.encode())
        (page_dir / "notes.txt").write_text("not a page")
    result_df = imports.import_page_files(
        spark, str(tmp_path / "saved pages"), tmp_path / "out"
    )
    assert sorted(result_df.collect()) == [
        (
            key,
            date(2024, 1, key),
            len(html.encode()),
            len(html),
            hashlib.sha256(html.encode()).hexdigest(),
        )
        for key, html in pages.items()
    ]
    saved_df = Lake(spark, tmp_path / "out").read(SAVED_PAGES)
    assert dict(saved_df.select("fetch_id", "html").collect()) == pages


def test_malformed_lines_are_quarantined_verbatim(spark, tmp_path):
    record = {
        "record_id": 1,
        "fetched_at": "2024-01-01T03:00:00.000001+03:00",
        "reg_number": " 007\n",
        "price": "",
        "attached_files": [["a", None, ""], None],
    }
    valid = json.dumps(record)
    # Synthetic malformed lines: a missing brace, a wrong type, a missing ID, and non-JSON text.
    malformed = [valid[:-1], valid.replace(": 1,", ': "x",'), '{"price": "1"}', "текст"]
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "export.jsonl").write_text(
        "\n".join([valid, *malformed, valid]), "utf-8"
    )
    result_df = imports.import_record_feed(
        spark, str(tmp_path / "feed"), tmp_path / "out"
    )
    [row] = (
        result_df.selectExpr("*", "unix_micros(fetched_at)")
        .drop("fetched_at")
        .collect()
    )
    assert row == (1, " 007\n", "", None, None, 2, 2, 1_704_067_200_000_001)
    quarantined = Lake(spark, tmp_path / "out").read(DAMAGED_LINES).collect()
    assert sorted(row.line for row in quarantined) == sorted(malformed)


def test_listing_many_small_directories_uses_few_tasks(spark, tmp_path):
    sizes = {tmp_path / str(i) / "file": i for i in range(300)}
    for path, size in sizes.items():
        path.parent.mkdir()
        path.write_bytes(bytes(size))
    files_df = list_files(spark, ObjectStore(spark, str(tmp_path)))
    assert_same_rows(
        files_df,
        [{"path": str(path), "size_bytes": size} for path, size in sizes.items()],
    )
    # Each task writes one file: one task for the root, and one per core for its subdirectories.
    assert len(files_df.inputFiles()) <= 1 + spark.sparkContext.defaultParallelism
