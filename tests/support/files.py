"""Archive builders and a reference implementation for resolving tender links to files."""

import hashlib
import io
import re
import struct
import zipfile
import zlib
from itertools import groupby

from tenderlake.plans.attachments_sql import ROUTE_ATTACHMENTS
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import DOCUMENTS, DOWNLOADS
from tests.support.tables import assert_same_rows, pick, records


class DosName(zipfile.ZipInfo):
    """A ZIP entry with a CP866 name and no UTF-8 flag, as written by legacy Russian archivers."""

    def _encodeFilenameFlags(self):
        return self.filename.encode("cp866"), self.flag_bits


def make_zip(*members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            entry = name if isinstance(name, zipfile.ZipInfo) else zipfile.ZipInfo(name)
            archive.writestr(entry, content, compression)
    return buffer.getvalue()


def make_rar(*members):
    """Build an uncompressed RAR 4 archive from (name, content[, header flags]) tuples."""

    def encode_block(block_type, flags, body=b""):
        header = struct.pack("<BHH", block_type, flags, 7 + len(body)) + body
        return struct.pack("<H", zlib.crc32(header) & 0xFFFF) + header

    def encode_file(name, content, flags=0):
        name, size = name.encode(), len(content)
        fields = (size, size, 3, zlib.crc32(content), 0, 20, 0x30, len(name), 0o100644)
        header = struct.pack("<IIBIIBBHI", *fields) + bytes(8 if flags & 0x100 else 0)
        return encode_block(0x74, 0x8000 | flags, header + name) + content

    files = b"".join(encode_file(*member) for member in members)
    return (
        b"Rar!\x1a\x07\x00"
        + encode_block(0x73, 0, bytes(6))
        + files
        + encode_block(0x7B, 0x4000)
    )


def make_docx(*paragraphs):
    """Build a minimal DOCX file with each paragraph split into two runs."""
    format_run = "<w:r><w:t>{}</w:t></w:r>".format
    body = "".join(
        f"<w:p>{format_run(text[:3])}{format_run(text[3:])}</w:p>"
        for text in paragraphs
    )
    document = f'<w:document xmlns:w="urn:example"><w:body>{body}</w:body></w:document>'
    return make_zip(("word/document.xml", document))


def make_rtf(*paragraphs):
    escaped = [
        "".join(f"\\'{byte:02x}" for byte in text.encode("cp1251"))
        for text in paragraphs
    ]
    return ("{\\rtf1\\ansi\\ansicpg1251 " + "\\par ".join(escaped) + "}").encode()


def sanitize_name(name):
    return re.sub(r"[()№,«»+\[\]]", "", name.split("/")[-1].replace(" ", "_"))


def file_metadata(name, content):
    digest = hashlib.sha256(content).hexdigest()
    return {
        "file_name": sanitize_name(name),
        "size_bytes": len(content),
        "sha256": digest,
    }


def _zip_members(payload):
    archive = zipfile.ZipFile(io.BytesIO(payload))
    for entry in archive.infolist():
        name = entry.filename
        if not entry.flag_bits & 0x800:
            name = name.encode("cp437").decode("cp866")
        if not name.endswith("/"):
            yield name, archive.read(entry)


def _rar_members(payload):
    stream = io.BytesIO(payload)
    assert stream.read(20).startswith(b"Rar!")
    while (base_header := stream.read(7)) and base_header[2] == 0x74:
        flags, header_size = struct.unpack("<HH", base_header[3:])
        header = stream.read(header_size - 7)
        size, _, _, checksum = struct.unpack("<IIBI", header[:13])
        content = stream.read(size)
        assert zlib.crc32(content) == checksum and not flags & 4
        if flags & 0xE0 != 0xE0:
            yield header[25:].decode().replace("\\", "/"), content


def members(route, payload):
    """List (position, name, content) per member, ending with (position, None, None) on error."""
    entries = []
    try:
        for member in {"zip": _zip_members, "rar": _rar_members}.get(
            route, lambda _: []
        )(payload):
            entries.append((len(entries) + 1, *member))
    except Exception:
        entries.append((len(entries) + 1, None, None))
    return entries


def resolve_downloaded_links(dataset, *overrides):
    """Return downloaded links with their `payload`, ordered by reg_number and link_rank."""
    payloads = {row["download_id"]: row["payload"] for row in dataset.rows(DOWNLOADS)}
    links = dataset.sql(
        f"{ROUTE_ATTACHMENTS} ORDER BY reg_number, link_rank", *overrides
    )
    return [{**link, "payload": payloads[link["download_id"]]} for link in links]


def all_files(links):
    """Yield each attachment followed by its readable archive members."""
    for link in links:
        yield {**link, "origin": "attachment"}
        for _, name, content in members(link["route"], link["payload"]):
            if name is not None:
                yield {
                    **link,
                    **file_metadata(name, content),
                    "payload": content,
                    "origin": link["route"],
                }


def stored_files(links, tender_ids):
    """Return the expected stored files for links whose reg_number is in `tender_ids`."""
    files_by_path = {}
    for file in all_files(link for link in links if link["reg_number"] in tender_ids):
        reg_number = file["reg_number"]
        name = file["file_name"]
        if name not in ("", ".", "..") and len(name.encode()) <= 255:
            path = f"docs/{reg_number}/{name}"
            files_by_path[path] = {
                **file,
                "tender_id": tender_ids[reg_number],
                "doc_path": path,
            }
    return list(files_by_path.values())


def compute_digests(files):
    """Yield each tender's file count, total size and digest of its file hashes in name order."""
    sorted_files = sorted(
        files, key=lambda file: (file["reg_number"], file["file_name"])
    )
    for tender_key, group in groupby(
        sorted_files, lambda file: pick(file, "reg_number", "tender_id")
    ):
        sizes, hashes = zip(*[(file["size_bytes"], file["sha256"]) for file in group])
        digest = hashlib.sha256("".join(hashes).encode()).hexdigest()
        totals = {"file_count": len(sizes), "total_bytes": sum(sizes)}
        yield {**tender_key, **totals, "content_digest": digest}


def awaiting_conversion(files):
    paths = {file["doc_path"] for file in files}
    doc_files = [file for file in files if file["doc_path"].lower().endswith(".doc")]
    return [file for file in doc_files if file["doc_path"] + "x" not in paths]


def tenders_without_documents(dataset):
    """Map each stored reg_number that has no documents to its tender_id."""
    query = """SELECT reg_number, min(tender_id) AS tender_id FROM tenders
        LEFT JOIN tender_documents USING (tender_id) GROUP BY ALL HAVING count(title) = 0"""
    return {row["reg_number"]: row["tender_id"] for row in dataset.sql(query)}


def assert_stored(spark, dataset, output_dir, expected_files):
    """Assert that the files were written and are the only additions to the documents table."""
    for file in expected_files:
        assert (output_dir / file["doc_path"]).read_bytes() == file["payload"]
    actual = records(Lake(spark, output_dir).read(DOCUMENTS))
    expected = dataset.rows(DOCUMENTS) + [
        {**file, "title": file["file_name"]} for file in expected_files
    ]
    columns = ("tender_id", "title", "doc_path")
    assert_same_rows(
        [pick(row, *columns) for row in actual],
        [pick(row, *columns) for row in expected],
    )
    assert len({row["document_id"] for row in actual}) == len(actual)
