"""Expand ZIP and RAR payloads into member rows. Members of any size are streamed, never to disk."""

import io
import struct
import zipfile
import zlib
from collections import namedtuple
from collections.abc import Collection, Iterator
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tenderlake.functions.paths import ARCHIVE_ROUTES
from tenderlake.operators.payloads import (
    format_error,
    flat_map,
    compute_size_and_sha256,
)

# Nested archives up to this size are buffered in memory. Larger ones are streamed from the parent.
_INNER_COPY_BYTES = 64 * 1024 * 1024

# The RAR 4 format: signature, header layouts, block types and flags.
_RAR_SIGNATURE = b"Rar!\x1a\x07\x00"
_RAR_BLOCK, _RAR_BLOCK_SIZE = "<HBHH", 7
_RAR_FILE, _RAR_FILE_SIZE = "<IIxI5xBH4x", 25
_RAR_UPPER, _RAR_UPPER_SIZE = "<II", 8
_RAR_FILE_BLOCK, _RAR_END_BLOCK = 0x74, 0x7B
_RAR_SPLIT_OR_ENCRYPTED = 0x0007
_RAR_FOLDER = 0x00E0
_RAR_HUGE = 0x0100
_RAR_HAS_DATA = 0x8000
_RAR_STORED = 0x30

_MEMBER_COLUMNS = {
    "member_path": "string",
    "member_pos": "int",
    "member_name": "string",
    "size_bytes": "bigint",
    "sha256": "string",
    "error": "string",
}
Member = namedtuple("Member", _MEMBER_COLUMNS, defaults=[None] * len(_MEMBER_COLUMNS))


def zip_members(packed: BinaryIO) -> Iterator[tuple[str, BinaryIO]]:
    """Yield each file's name and content. Names not flagged as UTF-8 use CP866 (Russian DOS)."""
    with zipfile.ZipFile(packed, metadata_encoding="cp866") as archive:
        for entry in archive.infolist():
            if not entry.orig_filename.endswith("/"):
                with archive.open(entry) as content:
                    yield entry.orig_filename, content


def _high_size_bits(flags: int, fields: bytes) -> tuple[int, int]:
    """Return the upper 32 bits of a member's packed and unpacked sizes, which most headers omit."""
    return (
        struct.unpack_from(_RAR_UPPER, fields, _RAR_FILE_SIZE)
        if flags & _RAR_HUGE
        else (0, 0)
    )


def _rar_blocks(packed: BinaryIO) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Yield the type, flags, remaining header fields and data of each block."""
    if packed.read(len(_RAR_SIGNATURE)) != _RAR_SIGNATURE:
        raise ValueError("not a RAR 4 archive")
    while header := packed.read(_RAR_BLOCK_SIZE):
        checksum, block_type, flags, header_size = struct.unpack(_RAR_BLOCK, header)
        if block_type == _RAR_END_BLOCK:
            return
        fields = packed.read(max(header_size - _RAR_BLOCK_SIZE, 0))
        if (
            header_size < _RAR_BLOCK_SIZE
            or zlib.crc32(header[2:] + fields) & 0xFFFF != checksum
        ):
            raise ValueError("damaged or encrypted header")
        data_size = int.from_bytes(fields[:4], "little") if flags & _RAR_HAS_DATA else 0
        if block_type == _RAR_FILE_BLOCK:
            data_size += _high_size_bits(flags, fields)[0] << 32
        yield block_type, flags, fields, packed.read(data_size)


def rar_members(packed: BinaryIO) -> Iterator[tuple[str, BinaryIO]]:
    """Yield each file's name and content. Only stored (uncompressed) members are supported."""
    for block_type, flags, fields, data in _rar_blocks(packed):
        if block_type != _RAR_FILE_BLOCK or flags & _RAR_FOLDER == _RAR_FOLDER:
            continue
        _, size, checksum, method, name_size = struct.unpack_from(_RAR_FILE, fields)
        if flags & _RAR_SPLIT_OR_ENCRYPTED or method != _RAR_STORED:
            raise ValueError("member is compressed, encrypted or split")
        size += _high_size_bits(flags, fields)[1] << 32
        if len(data) != size or zlib.crc32(data) != checksum:
            raise ValueError("member is cut off or fails its checksum")
        name_start = _RAR_FILE_SIZE + (_RAR_UPPER_SIZE if flags & _RAR_HUGE else 0)
        raw_name = fields[name_start : name_start + name_size].partition(b"\0")[0]
        try:
            name = raw_name.decode("utf-8")
        except UnicodeDecodeError:
            name = raw_name.decode("cp866")
        yield name.replace("\\", "/"), io.BytesIO(data)


_READERS = {"zip": zip_members, "rar": rar_members}


def read_contents_at(
    route: str, payload: bytes, positions: Collection[int]
) -> Iterator[tuple[int, BinaryIO]]:
    """Yield each position and its content. All must be readable; 0 is the payload itself."""
    if 0 in positions:
        yield 0, io.BytesIO(payload)
    if max_position := max(positions):
        members = zip(range(1, max_position + 1), _READERS[route](io.BytesIO(payload)))
        yield from ((pos, content) for pos, (_, content) in members if pos in positions)


def _read_members(
    route: str, packed: BinaryIO, parent_path: str = ""
) -> Iterator[tuple[Member, BinaryIO | None]]:
    """Yield an archive's members, stopping with an error row at the first unreadable one."""
    position = 1
    try:
        for name, content in _READERS[route](packed):
            size, digest = compute_size_and_sha256(content)
            yield Member(
                f"{parent_path}{position}", position, name, size, digest
            ), content
            position += 1
    except MemoryError:
        raise
    except (
        Exception
    ) as error:  # The decoders raise many unrelated exception types on corrupt data.
        yield Member(
            f"{parent_path}{position}", position, error=format_error(error)
        ), None


def _nested_archive_route(member: Member) -> str | None:
    name = (member.member_name or "").lower()
    return next((route for route in _READERS if name.endswith(f".{route}")), None)


def _member_rows(route: str, payload: bytes, nested: bool) -> Iterator[Member]:
    # Traverse depth-first so that only the enclosing archives, keyed by hash, are open.
    open_archives = {None: _read_members(route, io.BytesIO(payload))}
    while open_archives:
        member, content = next(next(reversed(open_archives.values())), (None, None))
        if member is None:
            open_archives.popitem()
            continue
        yield member
        if nested and (inner_route := _nested_archive_route(member)):
            parent_path = f"{member.member_path}/"
            if member.sha256 in open_archives:
                yield Member(f"{parent_path}1", 1, error="archive contains itself")
                continue
            content.seek(0)
            if member.size_bytes <= _INNER_COPY_BYTES:
                content = io.BytesIO(content.read())
            open_archives[member.sha256] = _read_members(
                inner_route, content, parent_path
            )


def unpack_archives(payloads: DataFrame, nested: bool = False) -> DataFrame:
    """Return one row per member of each `payload` with an archive `route`.

    A corrupt archive keeps the members read so far and ends with an `error` row. With `nested`,
    inner archives are unpacked recursively, and `member_path` gives each member's location.
    """
    member_rows = partial(_member_rows, nested=nested)
    archives = payloads.filter(col("route").isin(*ARCHIVE_ROUTES))
    return flat_map(archives, member_rows, ["route", "payload"], _MEMBER_COLUMNS)


def with_members(files: DataFrame) -> DataFrame:
    """Return each file's size and hash at position 0, followed by the members of any `payload`."""

    def expand_file(
        size: int, digest: str, route: str, payload: bytes | None
    ) -> Iterator[Member]:
        yield Member(member_pos=0, size_bytes=size, sha256=digest)
        if payload is not None:
            yield from _member_rows(route, payload, nested=False)

    return flat_map(
        files,
        expand_file,
        ["size_bytes", "sha256", "route", "payload"],
        _MEMBER_COLUMNS,
    )
