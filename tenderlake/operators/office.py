"""Extract text from office files and convert RTF-format .doc files to .docx."""

import io
import re
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame

from tenderlake.operators.payloads import flat_map

# The three parts of a minimal valid Office Open XML document.
_OOXML = "http://schemas.openxmlformats.org"
_BODY_PART = "word/document.xml"
_BODY_TYPE = (
    "application/vnd.openxmlformats-officedocument.wordprocessingml.document.main+xml"
)
_BODY = f'<w:document xmlns:w="{_OOXML}/wordprocessingml/2006/main"><w:body>%s</w:body></w:document>'
_CONTENT_TYPES = (
    f'<Types xmlns="{_OOXML}/package/2006/content-types">'
    '<Default Extension="rels" '
    'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    f'<Override PartName="/{_BODY_PART}" ContentType="{_BODY_TYPE}"/></Types>'
)
_RELATIONSHIPS = (
    f'<Relationships xmlns="{_OOXML}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_OOXML}/officeDocument/2006/relationships/officeDocument" '
    f'Target="{_BODY_PART}"/></Relationships>'
)
_NOT_XML = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]")

# RTF syntax: tokens, control words and symbols that map to text, and groups with no visible text.
_RTF_TOKEN = re.compile(
    rb"\\(?P<word>[a-zA-Z]+)(?P<number>-?[0-9]+)? ?|(?P<hex>(?:\\'[0-9a-fA-F]{2})+)"
    rb"|\\(?P<symbol>[\s\S])|(?P<brace>[{}])|(?P<plain>[^\\{}\r\n]+)"
)
_RTF_TEXT = {
    **dict.fromkeys((b"par", b"line", b"row", b"page", b"sect", b"\n"), "\n"),
    **{b"tab": "\t", b"cell": "\t", b"emdash": "—", b"endash": "–", b"~": "\xa0"},
    **{b"\\": "\\", b"{": "{", b"}": "}"},
}
_RTF_HIDDEN_GROUPS = {
    b"*",
    b"fonttbl",
    b"colortbl",
    b"stylesheet",
    b"info",
    b"pict",
    b"object",
}


def _stream_paragraphs(body: BinaryIO) -> list[str]:
    """Parse document XML incrementally as it is decompressed, keeping only the paragraph text."""
    paragraphs = []
    open_paragraphs = []
    ancestors = []
    for event, element in ElementTree.iterparse(body, ("start", "end")):
        if not ancestors:
            namespace = element.tag[: element.tag.find("}") + 1]
        if event == "start":
            ancestors.append(element)
            if element.tag == f"{namespace}p":
                paragraphs.append([])
                open_paragraphs.append(paragraphs[-1])
            continue
        if element.tag == f"{namespace}p":
            open_paragraphs.pop()
        elif element.tag == f"{namespace}t":
            for paragraph in open_paragraphs:
                paragraph.append(element.text or "")
        ancestors.pop()
        if ancestors:
            ancestors[-1].remove(element)
    return list(map("".join, paragraphs))


def docx_paragraphs(payload: bytes) -> list[str]:
    """Return the text of each paragraph, or an empty list if the file is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(payload)) as package, package.open(
            _BODY_PART
        ) as body:
            return _stream_paragraphs(body)
    except MemoryError:
        raise
    except (
        Exception
    ):  # The decoders raise many unrelated exception types on corrupt input.
        return []


def txt_paragraphs(payload: bytes) -> list[str]:
    """Return the lines of a text file, decoded as UTF-8 with a fallback to Windows-1251."""
    try:
        return payload.decode("utf-8").split("\n")
    except UnicodeDecodeError:
        return payload.decode("cp1251", errors="replace").split("\n")


def rtf_paragraphs(payload: bytes) -> list[str]:
    """Return the visible paragraphs of an RTF file. Raise ValueError for non-RTF content."""
    if not payload.lstrip().startswith(b"{\\rtf"):
        raise ValueError("not an RTF document")
    parts, group_stack = [], []
    encoding = "cp1251"
    hidden = False
    fallback_length = 1
    to_skip = 0
    for token in _RTF_TOKEN.finditer(payload):
        control = token["word"] or token["symbol"]
        number = int(token["number"] or 0)
        text = ""
        if token["brace"] == b"{":
            group_stack.append((hidden, fallback_length))
        elif token["brace"] and group_stack:
            (hidden, fallback_length), to_skip = group_stack.pop(), 0
        elif token["hex"] or token["plain"]:
            raw = token["plain"] or bytes.fromhex(
                token["hex"].replace(b"\\'", b"").decode()
            )
            text = raw[to_skip:].decode(encoding, "replace")
            to_skip = max(0, to_skip - len(raw))
        elif control == b"u":
            text = chr(number & 0xFFFF)
            to_skip = fallback_length
        elif control == b"uc":
            fallback_length = max(0, number)
        elif control == b"ansicpg":
            encoding = f"cp{number}"
        else:
            text = _RTF_TEXT.get(control, "")
            hidden = hidden or control in _RTF_HIDDEN_GROUPS
        if not hidden:
            parts.append(text)
    utf16 = "".join(parts).encode("utf-16", "surrogatepass")
    return utf16.decode("utf-16", "replace").removesuffix("\n").split("\n")


def rtf_to_docx(payload: bytes) -> bytes:
    """Convert an RTF file to a .docx of unformatted paragraphs. The output is deterministic."""
    body = "".join(
        f'<w:p><w:r><w:t xml:space="preserve">{escape(_NOT_XML.sub("", text))}</w:t></w:r></w:p>'
        for text in rtf_paragraphs(payload)
    )
    parts = {
        "[Content_Types].xml": _CONTENT_TYPES,
        "_rels/.rels": _RELATIONSHIPS,
        _BODY_PART: _BODY % body,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for name, text in parts.items():
            package.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


TEXT_READERS = {"docx": docx_paragraphs, "txt": txt_paragraphs}


def extract_paragraphs(payloads_df: DataFrame) -> DataFrame:
    """Return one row per paragraph of each `payload`, parsed according to its `file_extension`."""

    def enumerate_paragraphs(
        extension: str, payload: bytes
    ) -> Iterator[tuple[int, str]]:
        return enumerate(TEXT_READERS[extension](payload), 1)

    output_schema = {"paragraph_no": "int", "paragraph": "string"}
    return flat_map(
        payloads_df, enumerate_paragraphs, ["file_extension", "payload"], output_schema
    )
