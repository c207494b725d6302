"""Tests for writing attachments to the object store and the documents table."""

from pathlib import Path

from pyspark.sql.functions import col

from tenderlake.operators import attachments, office
from tenderlake.operators.payloads import flat_map
from tenderlake.plans import conversion, loading, storing
from tenderlake.sources.download_log import reopen
from tenderlake.sources.lake import Lake
from tenderlake.sources.objects import write_objects
from tenderlake.sources.schemas import (
    ATTACHMENT_PROBLEMS,
    CONVERSION_QUEUE,
    DOCUMENTS,
    DOWNLOADS,
    LINKS,
    TENDERS,
)
from tests.support import files, loads
from tests.support.files import assert_stored
from tests.support.tables import Dataset, Feed, assert_same_rows, pick, stopped_before


def expected_files(dataset):
    return files.stored_files(
        files.resolve_downloaded_links(dataset),
        files.tenders_without_documents(dataset),
    )


def test_store_attachments(spark, dataset, tmp_path):
    expected = expected_files(dataset)
    stored_df = storing.store_attachments(spark, dataset.path, tmp_path)
    assert_same_rows(stored_df, [pick(file, *stored_df.columns) for file in expected])
    assert_stored(spark, dataset, tmp_path, expected)
    assert sum(path.is_file() for path in tmp_path.glob("docs/**/*")) == len(expected)

    queued_df = Lake(spark, tmp_path).read(CONVERSION_QUEUE).select("doc_path")
    assert_same_rows(
        queued_df,
        [pick(file, "doc_path") for file in files.awaiting_conversion(expected)],
    )


def test_load_documents_from_pages(spark, dataset, tmp_path):
    stored_df = loading.load_documents_from_pages(spark, dataset.path, tmp_path)
    tender_ids = dict(
        Lake(spark, tmp_path).read(TENDERS).select("reg_number", "tender_id").collect()
    )
    expected = [
        {**file, "tender_id": tender_ids[file["reg_number"]]}
        for file in loads.files_from_pages(dataset)
    ]
    assert_same_rows(stored_df, [pick(file, *stored_df.columns) for file in expected])
    assert_stored(spark, dataset, tmp_path, expected)


def test_load_documents_from_pages_recovers_after_crash(spark, awkward, tmp_path):
    with stopped_before(DOCUMENTS, "insert"):
        loading.load_documents_from_pages(spark, awkward.path, tmp_path)
    stored_df = loading.load_documents_from_pages(spark, awkward.path, tmp_path)
    assert_same_rows(
        stored_df,
        [pick(file, *stored_df.columns) for file in loads.files_from_pages(awkward)],
    )


def test_failed_write_is_recorded_and_retried_on_next_run(spark, awkward, tmp_path):
    expected = expected_files(awkward)
    conflicting_dir = tmp_path / expected[0]["doc_path"]
    conflicting_dir.mkdir(parents=True)
    storing.store_attachments(spark, awkward.path, tmp_path)
    assert_stored(spark, awkward, tmp_path, expected[1:])
    problems = {
        row.problem for row in Lake(spark, tmp_path).read(ATTACHMENT_PROBLEMS).collect()
    }
    assert problems == {
        "failed_download",
        "damaged_archive",
        "refused_name",
        "failed_write",
    }

    conflicting_dir.rmdir()
    storing.store_attachments(spark, awkward.path, tmp_path)
    assert storing.store_attachments(spark, awkward.path, tmp_path).isEmpty()
    assert_stored(spark, awkward, tmp_path, expected)


def test_shared_payload_scans_only_its_source_file_and_is_sent_once(
    spark, tmp_path, monkeypatch
):
    def make_download(download_id, url, payload):
        return {
            "download_id": download_id,
            "url": url,
            "http_status": 200,
            "payload": payload,
        }

    def spy_reopen(requested_df):
        payloads_df = reopen(requested_df)
        opened_files.update(Path(file).name for file in payloads_df.inputFiles())
        return payloads_df

    def spy_flat_map(df, *args):
        payload_counts.append(df.count() if "payload" in df.columns else 0)
        return flat_map(df, *args)

    tender_ids = range(10_000)
    opened_files = set()
    payload_counts = []
    link = {"link_pos": 1, "title": "form.pdf"}
    tables = [
        (TENDERS, [{"tender_id": n, "reg_number": str(n)} for n in tender_ids]),
        (
            LINKS,
            [
                link | {"link_id": n, "reg_number": str(n), "url": "ab"[n % 2]}
                for n in tender_ids
            ],
        ),
    ]
    data_dir = Dataset.write(tmp_path / "журнал 100%", tables).path
    Feed(spark, DOWNLOADS, f"{data_dir}/{DOWNLOADS.name}.parquet").deliver(
        [make_download(1, "a", b"superseded"), make_download(2, "unlinked", b"other")],
        [make_download(3, "a", b"form"), make_download(4, "b", b"form")],
    )
    for module in (attachments, storing):
        monkeypatch.setattr(module, "reopen", spy_reopen)
    monkeypatch.setattr(storing, "flat_map", spy_flat_map)
    assert storing.store_attachments(spark, data_dir, tmp_path).count() == len(
        tender_ids
    )
    assert (opened_files, sum(payload_counts)) == ({"2.parquet"}, 1)
    assert [path.read_bytes() for path in tmp_path.glob("docs/*/*")] == [b"form"] * len(
        tender_ids
    )


def test_write_objects_rejects_path_traversal_and_invalid_keys(spark, tmp_path):
    keys = [
        "../out",
        "a/../../out",
        str(tmp_path / "out"),
        "a\0b",
        "a/",
        "ТЗ 100%.tar.gz",
    ]
    objects_df = spark.createDataFrame(
        [(key, b"bytes") for key in keys], "doc_path string, content binary"
    )
    root = tmp_path / "папка 1"
    written_df = write_objects(objects_df, str(root)).filter(col("error").isNull())
    assert [row.doc_path for row in written_df.collect()] == keys[-1:]
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [root / keys[-1]]
    assert Path(root, keys[-1]).read_bytes() == b"bytes"


def test_doc_conversion_writes_sibling_docx_with_same_text(spark, dataset, tmp_path):
    tenders = dataset.sql(
        "SELECT reg_number, min(tender_id) AS id FROM tenders GROUP BY ALL"
    )
    linked_files = files.stored_files(
        files.resolve_downloaded_links(dataset),
        {row["reg_number"]: row["id"] for row in tenders},
    )
    docs = {
        file["doc_path"]: file
        for file in linked_files
        if file["file_name"].lower().endswith(".doc")
    }
    expected = {**docs, **{file["doc_path"]: file for file in expected_files(dataset)}}
    document_rows = dataset.sql(
        "SELECT * FROM tender_documents JOIN tenders USING (tender_id)"
    )
    registered_paths = {
        f"docs/{row['reg_number']}/{row['title']}" for row in document_rows
    }

    report = conversion.convert_doc_to_docx(spark, dataset.path, tmp_path).collect()
    assert len(report) == len(docs)
    for row in report:
        doc = docs[f"docs/{row.reg_number}/{row.file_name}"]
        docx_path = doc["doc_path"] + "x"
        if docx_path in registered_paths or docx_path in expected:
            assert row.outcome == "has_sibling"
        elif not doc["payload"].startswith(b"{\\rtf"):
            assert row.outcome == "unreadable"
        else:
            assert (row.outcome, row.docx_path) == ("text_only", docx_path)
            content = (tmp_path / docx_path).read_bytes()
            assert files.make_rtf(*office.docx_paragraphs(content)) == doc["payload"]
            name = doc["file_name"] + "x"
            expected[docx_path] = {
                **doc,
                "doc_path": docx_path,
                "file_name": name,
                "payload": content,
            }
    new_files = [
        file for path, file in expected.items() if path not in registered_paths
    ]
    assert_stored(spark, dataset, tmp_path, new_files)


def test_unextracted_docx_in_archive_does_not_prevent_conversion(spark, tmp_path):
    archive = files.make_zip(
        ("a.doc", files.make_rtf("Смета")), ("a.docx", b"never registered")
    )
    tables = [
        (TENDERS, [{"tender_id": 1, "reg_number": "1"}]),
        (DOCUMENTS, [{"document_id": 1, "tender_id": 1, "title": "a.zip"}]),
        (
            LINKS,
            [
                {
                    "link_id": 1,
                    "link_pos": 1,
                    "reg_number": "1",
                    "title": "a.zip",
                    "url": "u",
                }
            ],
        ),
        (
            DOWNLOADS,
            [{"download_id": 1, "url": "u", "http_status": 200, "payload": archive}],
        ),
    ]
    report_df = conversion.convert_doc_to_docx(
        spark, Dataset.write(tmp_path, tables).path
    )
    assert report_df.select("outcome", "docx_path").collect() == [
        ("text_only", "docs/1/a.docx")
    ]
