"""Test archive and office file processing against sequential reference implementations."""

import hashlib
import io
import re
import zipfile
from collections import Counter, defaultdict
from unittest import mock

import pytest

from tenderlake.operators import archives, office
from tenderlake.operators.payloads import flat_map
from tenderlake.plans import attachments, search
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import DOWNLOADS, FILE_LISTS, LINKS, URLS_TO_REFETCH
from tests.support import files
from tests.support.files import DosName, make_rar, make_rtf, make_zip
from tests.support.tables import Dataset, assert_same_rows, pick

UNREADABLE = {"file_name": None, "size_bytes": None, "sha256": None, "failed": True}


def member_row(link, name, content):
    metadata = (
        UNREADABLE
        if name is None
        else {**files.file_metadata(name, content), "failed": False}
    )
    return {**pick(link, "reg_number", "title"), **metadata}


@pytest.mark.parametrize("route", ["zip", "rar"])
def test_expands_top_level_archives(spark, dataset, route):
    expected = [
        {**member_row(link, name, content), "member_pos": position, "member_name": name}
        for link in files.resolve_downloaded_links(dataset)
        if link["route"] == route
        for position, name, content in files.members(route, link["payload"])
    ]
    assert_same_rows(
        getattr(attachments, f"expand_{route}_archives")(spark, dataset.path), expected
    )


def test_expands_nested_archives(spark, dataset):
    def walk(link, route, payload, parent_path):
        for position, name, content in files.members(route, payload):
            path = [*parent_path, str(position)]
            yield {
                **member_row(link, name, content),
                "member_path": "/".join(path),
                "depth": len(path),
            }
            if name and name.lower().endswith((".zip", ".rar")):
                yield from walk(link, name.lower()[-3:], content, path)

    links = files.resolve_downloaded_links(dataset)
    expected = [
        row for link in links for row in walk(link, link["route"], link["payload"], [])
    ]
    assert_same_rows(attachments.expand_nested_archives(spark, dataset.path), expected)


def test_builds_manifest_and_writes_file_lists(spark, dataset, tmp_path):
    file_lists, expected = defaultdict(list), []
    for file in files.all_files(files.resolve_downloaded_links(dataset)):
        if file["file_name"]:
            file_lists[file["reg_number"]].append(file["file_name"])
            archive_title = None if file["origin"] == "attachment" else file["title"]
            location = {
                "file_pos": len(file_lists[file["reg_number"]]),
                "archive_title": archive_title,
            }
            expected.append({**pick(file, "reg_number", "file_name"), **location})
    assert_same_rows(
        attachments.attachment_manifest(spark, dataset.path, tmp_path), expected
    )

    written_rows = Lake(spark, tmp_path).read(FILE_LISTS).collect()
    assert len(written_rows) == len(file_lists) and dict(written_rows) == file_lists


def test_storage_by_file_type(spark, dataset):
    groups = defaultdict(list)
    for file in files.all_files(files.resolve_downloaded_links(dataset)):
        _, separator, extension = file["file_name"].rpartition(".")
        groups[file["origin"], extension.lower() if separator else ""].append(file)
    expected = [
        {
            "origin": origin,
            "file_type": file_type,
            "file_count": len(group),
            "tender_count": len({file["reg_number"] for file in group}),
            "total_bytes": sum(len(file["payload"]) for file in group),
            "max_bytes": max(len(file["payload"]) for file in group),
            "distinct_bytes": sum(map(len, {file["payload"] for file in group})),
        }
        for (origin, file_type), group in groups.items()
    ]
    assert_same_rows(attachments.storage_by_file_type(spark, dataset.path), expected)


def extract_paragraphs(link):
    payload = link["payload"]
    if link["file_extension"] == "txt":
        is_utf8 = payload.decode(errors="ignore").encode() == payload
        return payload.decode("utf-8" if is_utf8 else "cp1251", "replace").split("\n")
    if link["file_extension"] != "docx":
        return []
    try:
        body = zipfile.ZipFile(io.BytesIO(payload)).read("word/document.xml").decode()
    except (zipfile.BadZipFile, KeyError):
        return []
    return [
        re.sub("<[^>]*>", "", paragraph) for paragraph in re.split("<w:p/?>", body)[1:]
    ]


def test_finds_phrases_in_attachment_text(spark, dataset):
    stems_by_phrase = {
        "сайт": ["сайт"],
        "разработка сайта": ["разработк", "сайт"],
        "мобильное приложение": ["мобильн", "приложен"],
    }
    expected = []
    for link in files.resolve_downloaded_links(dataset):
        for phrase, stems in stems_by_phrase.items():
            hits = [
                position
                for position, text in enumerate(extract_paragraphs(link), 1)
                if all(re.search(rf"\b{stem}", text.lower()) for stem in stems)
            ]
            if hits:
                hit_summary = {
                    "phrase": phrase,
                    "hit_count": len(hits),
                    "first_paragraph": hits[0],
                }
                expected.append({**pick(link, "reg_number", "title"), **hit_summary})
    assert_same_rows(search.search_attachment_text(spark, dataset.path), expected)


@pytest.mark.parametrize("threads", [1, 4])
def test_flat_map_preserves_row_alignment_across_batches(spark, threads):
    sizes_df = spark.range(0, 30_000, 7_000, numPartitions=1)
    expanded_df = flat_map(
        sizes_df, lambda size: zip(range(size)), ["id"], {"step": "int"}, threads
    )
    totals = expanded_df.groupBy("id").sum("step").collect()
    assert dict(totals) == {
        size: sum(range(size)) for size in range(7_000, 30_000, 7_000)
    }


def test_archive_members_round_trip():
    members = [("папка/ТЗ.pdf", b"one"), ("café.pdf", b""), ("big", bytes(5_000_000))]

    def unpack(reader, payload):
        return [(name, content.read()) for name, content in reader(io.BytesIO(payload))]

    assert unpack(archives.zip_members, make_zip(("папка/", b""), *members)) == members
    assert unpack(archives.zip_members, make_zip((DosName("ТЗ.pdf"), b"x"))) == [
        ("ТЗ.pdf", b"x")
    ]
    assert (
        unpack(archives.rar_members, make_rar(("папка", b"", 0xE0), *members))
        == members
    )


def test_unpacks_member_over_one_gib_and_following_member(spark):
    buffer = io.BytesIO()
    digest = hashlib.sha256()
    chunk = bytes(2**20)
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        with archive.open("huge", "w") as member:
            for _ in range(1_025):
                member.write(chunk)
                digest.update(chunk)
        archive.writestr("next", b"")
    payloads_df = spark.createDataFrame(
        [("zip", buffer.getvalue())], "route string, payload binary"
    )
    assert archives.unpack_archives(payloads_df).select(
        "member_name", "size_bytes", "sha256"
    ).collect() == [
        ("huge", 1_025 * 2**20, digest.hexdigest()),
        ("next", 0, hashlib.sha256().hexdigest()),
    ]


def test_nested_archive_over_copy_limit_is_read_in_place(spark, monkeypatch):
    monkeypatch.setattr(archives, "_INNER_COPY_BYTES", 0)
    payload = make_zip(
        ("a.zip", make_zip(("b.rar", make_rar(("c", b"x"))))), ("d", b"")
    )
    payloads_df = spark.createDataFrame(
        [("zip", payload)], "route string, payload binary"
    )
    actual = (
        archives.unpack_archives(payloads_df, nested=True)
        .select("member_path", "member_name")
        .collect()
    )
    assert actual == [("1", "a.zip"), ("1/1", "b.rar"), ("1/1/1", "c"), ("2", "d")]


@pytest.mark.parametrize("route, make", [("zip", make_zip), ("rar", make_rar)])
def test_corrupt_archives_do_not_fail_job_or_emit_corrupt_content(spark, route, make):
    # Synthetic corruption: truncate the archive at every offset, and invert each byte in turn.
    intact = make(("a", b"first"), ("b", b"second"))
    corrupted = [intact[:offset] for offset in range(len(intact))]
    corrupted += [
        intact[:offset] + bytes([intact[offset] ^ 0xFF]) + intact[offset + 1 :]
        for offset in range(len(intact))
    ]
    rows = [(index, route, payload) for index, payload in enumerate(corrupted)]
    payloads_df = spark.createDataFrame(rows, "id int, route string, payload binary")
    members = archives.unpack_archives(payloads_df).collect()
    valid_hashes = {
        hashlib.sha256(content).hexdigest() for content in (b"first", b"second")
    }
    assert {row.sha256 for row in members if not row.error} == valid_hashes
    assert set(Counter(row.id for row in members if row.error).values()) == {1}


def test_unpacks_archives_nested_beyond_recursion_limit(spark):
    payload = make_rar(("end.txt", b"end"))
    for _ in range(1_500):
        payload = make_rar(("in.rar", payload))
    payloads_df = spark.createDataFrame(
        [("rar", payload)], "route string, payload binary"
    )
    assert (
        archives.unpack_archives(payloads_df, nested=True)
        .filter("error IS NULL")
        .count()
        == 1_501
    )


def test_self_containing_archive_terminates_with_error():
    with mock.patch.dict(
        archives._READERS, zip=lambda _: [("self.zip", io.BytesIO(b"quine"))]
    ):
        rows = list(archives._member_rows("zip", b"quine", nested=True))
    assert [row.member_path for row in rows] == ["1", "1/1", "1/1/1"]
    assert rows[-1].error == "archive contains itself"


@pytest.mark.parametrize(
    "rtf, expected",
    [
        (make_rtf("Смета", "", "A < B & C"), ["Смета", "", "A < B & C"]),
        (
            rb"{\rtf1{\fonttbl{\f0 Arial;}}{\*\generator x}{\b bold} \{x\}\tab y\par}",
            ["bold {x}\ty"],
        ),
        (rb"{\rtf1\ansicpg1252 caf\'e9 \u%d?\uc0\u%d !}" % (1071, 1103), ["café Яя!"]),
        (rb"{\rtf1 \u-10179\'3f\u-8704\'3f\'01}", ["\N{GRINNING FACE}"]),
    ],
)
def test_rtf_to_docx_preserves_text(rtf, expected):
    assert office.docx_paragraphs(office.rtf_to_docx(rtf)) == expected


def test_reads_rar_member_with_64_bit_sizes():
    buffer = io.BytesIO(make_rar(("wide.txt", b"content", 0x100), ("next", b"x")))
    members = [(name, content.read()) for name, content in archives.rar_members(buffer)]
    assert members == [("wide.txt", b"content"), ("next", b"x")]


def test_detects_bad_downloads_and_lists_urls_to_refetch(spark, tmp_path):
    # Synthetic payloads. The latest download with a non-null payload is used for each URL.
    downloads = [
        ("page", b"%PDF-"),
        ("page", b" \n" * 99 + b"<!DOCTYPE Html"),
        ("page", None),
    ]
    downloads += [
        ("word", b""),
        ("word", b"\xd0\xcf\x11\xe0"),
        ("none", b""),
        ("low", b"pk"),
    ]
    good_links = {
        "a.HTM": "page",
        "a.doc": "word",
        "low.txt": "low",
        "missing.pdf": "nowhere",
    }
    bad_links = {
        "a.pdf": "page",
        "a.txt": "page",
        "a.docx": "word",
        "b.html": "none",
        "zip": "low",
    }
    links = [
        {
            "link_id": index,
            "link_pos": index,
            "reg_number": "№ 1",
            "title": title,
            "url": url,
        }
        for index, (title, url) in enumerate((good_links | bad_links).items())
    ]
    download_rows = [
        {"download_id": index, "url": url, "http_status": 200, "payload": payload}
        for index, (url, payload) in enumerate(downloads)
    ]
    folder = Dataset.write(tmp_path, [(LINKS, links), (DOWNLOADS, download_rows)]).path
    actual_df = attachments.find_bad_downloads(spark, folder, folder).select(
        "title", "content_type"
    )
    assert dict(actual_df.collect()) == dict(
        zip(bad_links, ["html", "html", "ole", "empty", "other"])
    )
    refetch_rows = (
        Lake(spark, folder).read(URLS_TO_REFETCH).select("url", "link_count").collect()
    )
    assert sorted(refetch_rows) == [("low", 1), ("none", 1), ("page", 2), ("word", 1)]
