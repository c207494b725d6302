"""Column expressions for URLs, file names and storage paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    concat,
    flatten,
    lit,
    lower,
    octet_length,
    regexp_extract,
    replace,
    substring_index,
    translate,
    when,
)

from tenderlake.functions.text import null_if_empty, strip
from tenderlake.vocabulary import DOCUMENT_PREFIX

# URL substrings that identify each page type.
RESULTS_URL_MARKER = "results.html"
DETAIL_URL_MARKER = "common-info"
DOCUMENTS_URL_MARKER = "documents"

ARCHIVE_ROUTES = ("zip", "rar")
MAX_NAME_BYTES = 255

# Characters removed from file names before storage.
_REMOVED_NAME_CHARS = "()№,«»+[]"


def page_kind(url: Column) -> Column:
    """Classify a URL as 'results', 'detail', 'documents' or 'other'."""
    return (
        when(url.contains(RESULTS_URL_MARKER), "results")
        .when(url.contains(DETAIL_URL_MARKER), "detail")
        .when(url.contains(DOCUMENTS_URL_MARKER), "documents")
        .otherwise("other")
    )


def documents_url(detail_url: Column | str) -> Column:
    """Return the URL of the page that lists a tender's files."""
    return replace(detail_url, lit(DETAIL_URL_MARKER), lit(DOCUMENTS_URL_MARKER))


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host without 'www.' from a loosely formatted URL, or null if absent."""
    host = regexp_extract(lower(strip(url)), r"^(?:https?://)?(?:www\.)?([^/]*)", 1)
    return null_if_empty(host)


def clean_link_title(title: Column | str) -> Column:
    """Remove CRLF sequences and surrounding whitespace from a link title."""
    return strip(replace(title, lit("\r\n")))


def sanitize_file_name(name: Column | str) -> Column:
    """Return the basename with spaces replaced by '_' and `_REMOVED_NAME_CHARS` dropped."""
    return translate(substring_index(name, "/", -1), " " + _REMOVED_NAME_CHARS, "_")


def is_storable_name(name: Column) -> Column:
    """Return whether a sanitized name is a valid file name."""
    return ~name.isin("", ".", "..") & (octet_length(name) <= MAX_NAME_BYTES)


def file_extension(name: Column | str) -> Column:
    """Return the text after the last dot, or the whole name if it has no dot, in lowercase."""
    return lower(substring_index(name, ".", -1))


def file_type(name: Column) -> Column:
    """Return the extension, or '' if the name has no dot."""
    return when(name.contains("."), file_extension(name)).otherwise("")


def attachment_route(extension: Column) -> Column:
    """Return the processing route for an attachment: 'doc', 'zip', 'rar' or 'plain'."""
    return when(extension.isin("doc", *ARCHIVE_ROUTES), extension).otherwise("plain")


def is_doc(name: Column | str) -> Column:
    """Return whether the name has the legacy Word extension, .doc."""
    return lower(name).endswith(".doc")


def converted_docx_name(name: Column | str) -> Column:
    """Return the name of a .doc file after conversion to .docx."""
    return concat(name, lit("x"))


def document_path(
    tender_number: Column | str, name: Column | str, prefix: str = DOCUMENT_PREFIX
) -> Column:
    """Build the object store path for a tender's file."""
    return concat(lit(prefix), tender_number, lit("/"), name)


def flatten_names(nested: Column | str) -> Column:
    """Flatten nested arrays into their non-empty names, preserving order and duplicates."""
    return F.filter(flatten(array_compact(nested)), lambda name: name != "")
