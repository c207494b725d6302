"""Content type detection from magic bytes, and validation against the file extension."""

from pyspark.sql import Column
from pyspark.sql.functions import decode, length, lit, substring, when

# Magic bytes for each file type.
SIGNATURES = {
    "zip": b"PK",
    "rar": b"Rar!",
    "pdf": b"%PDF-",
    "rtf": b"{\\rtf",
    "ole": bytes.fromhex("D0CF11E0"),
}

# Content types allowed for each extension.
EXPECTED_TYPES_BY_EXTENSION = {
    "zip": ["zip"],
    "docx": ["zip"],
    "rar": ["rar"],
    "pdf": ["pdf"],
    "doc": ["rtf", "ole"],
}

_HTML_START = r"(?i)^\s*+<(html|!doctype html)"
_HTML_START_BYTES = len("<!doctype html")


def content_type(payload: Column) -> Column:
    """Classify a payload as 'empty', a `SIGNATURES` key, 'html' or 'other'.

    Leading whitespace is allowed only for HTML.
    """
    detected_type = when(length(payload) == 0, "empty")
    for name, signature in SIGNATURES.items():
        detected_type = detected_type.when(
            substring(payload, 1, len(signature)) == lit(signature), name
        )
    head = decode(substring(payload, 1, _HTML_START_BYTES), "ISO-8859-1")
    text = when(head.rlike(r"^\s"), decode(payload, "ISO-8859-1")).otherwise(head)
    return detected_type.when(text.rlike(_HTML_START), "html").otherwise("other")


def is_invalid_content(detected_type: Column, extension: Column) -> Column:
    """Return whether a file is empty, is unexpected HTML, or does not match its extension."""
    is_invalid = (detected_type == "empty") | (
        (detected_type == "html") & ~extension.isin("html", "htm")
    )
    for known_extension, expected_types in EXPECTED_TYPES_BY_EXTENSION.items():
        is_invalid |= (extension == known_extension) & ~detected_type.isin(
            expected_types
        )
    return is_invalid
