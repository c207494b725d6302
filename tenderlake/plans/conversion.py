"""Jobs that convert legacy Word attachments to .docx files stored alongside the originals.

Every job and stream that stores a .doc file adds it to conversion_queue. The built-in converter
only extracts text from RTF files. Its output is therefore reported as `text_only`, and the source
files stay queued until a full converter has replaced that output. A .docx supplied with the tender
is never overwritten.
"""

import io
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from tenderlake.concurrency import run_concurrently
from tenderlake.functions import paths
from tenderlake.operators import attachments, catalog, office
from tenderlake.operators.attachments import FILE_KEY
from tenderlake.operators.payloads import format_error, flat_map
from tenderlake.plans import storing, upkeep
from tenderlake.plans.storing import FAILED_WRITE
from tenderlake.sources.folders import materialize
from tenderlake.sources.lake import Lake
from tenderlake.sources.objects import PUT_COLUMNS, StorageLocation, ObjectStore
from tenderlake.sources.schemas import (
    ATTACHMENT_PROBLEMS,
    CONVERSION_QUEUE,
    CONVERTED_COPIES,
    DOCUMENTS,
    TENDERS,
)
from tenderlake.vocabulary import DOCUMENT_PREFIX

# Converts .doc bytes to .docx bytes. Raises ValueError on unreadable input.
Converter = Callable[[bytes], bytes]

_CONVERTED = "converted"
_TEXT_ONLY = "text_only"
_HAS_SIBLING = "has_sibling"
_SIBLING_KEY = list(CONVERTED_COPIES.key)
_FILES_PER_TASK = 500


def _get_registered_docx(lake: Lake, tenders: DataFrame) -> DataFrame:
    """Return reg_number, tender_id and `docx_title` for the tenders' registered .docx files."""
    docx_files = lake.read_for(DOCUMENTS, tenders).filter(
        paths.file_extension("title") == "docx"
    )
    joined = catalog.join_documents_to_tenders(docx_files, tenders)
    return joined.select("reg_number", "tender_id", col("title").alias("docx_title"))


def _classify_queued_files(lake: Lake, queue: DataFrame, text_only: bool) -> DataFrame:
    """Return the queue with `outcome` set for files that need no conversion or cannot be converted."""
    registered = _get_registered_docx(lake, lake.read_for(TENDERS, queue))
    registered = registered.select(
        *_SIBLING_KEY, lit(True).alias("registered")
    ).distinct()
    has_original_docx = col("registered") & col("source_sha256").isNull()
    is_up_to_date = col("registered") & (col("source_sha256") == col("sha256"))
    outcome = (
        when(has_original_docx | (is_up_to_date & ~col("text_only")), _HAS_SIBLING)
        .when(is_up_to_date & lit(text_only), _TEXT_ONLY)
        .when(~paths.is_storable_name(col("docx_title")), "refused_name")
    )
    return materialize(
        queue.withColumn("docx_title", paths.converted_docx_name("title"))
        .join(registered, _SIBLING_KEY, "left")
        .join(lake.read_or_empty(CONVERTED_COPIES), _SIBLING_KEY, "left")
        .withColumns({"outcome": outcome, "source_sha256": col("sha256")})
        .select(*_SIBLING_KEY, *CONVERSION_QUEUE.key, "source_sha256", "outcome")
    )


def _convert(
    docs: DataFrame, location: StorageLocation, converter: Converter | None
) -> DataFrame:
    """Convert each stored file and write the .docx next to it, without shuffling file contents."""
    store, success_outcome, cache = (
        ObjectStore(docs.sparkSession, location.root),
        _CONVERTED,
        [(None, None)],
    )
    if converter is None:
        converter, success_outcome = office.rtf_to_docx, _TEXT_ONLY

    def convert_file(reg_number: str, title: str, docx_title: str) -> list[tuple]:
        tender_prefix = f"{location.key_prefix}{reg_number}/"
        try:
            content = store.get(tender_prefix + title)
            cached_content, docx = cache[0]
            if content != cached_content:
                docx = converter(content)
                cache[0] = content, docx
        except (OSError, ValueError, LookupError) as error:
            return [("unreadable", None, None, format_error(error))]
        size, digest, error = store.put(tender_prefix + docx_title, io.BytesIO(docx))
        return [(FAILED_WRITE if error else success_outcome, size, digest, error)]

    # Sorting by hash makes identical files adjacent, so each is converted once per task.
    # Range partitioning on the full key still splits a heavily duplicated file across tasks.
    num_partitions = docs.count() // _FILES_PER_TASK + 1
    sort_keys = ["source_sha256", *_SIBLING_KEY]
    partitioned = docs.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(sort_keys)
    input_columns = ["reg_number", "title", "docx_title"]
    output_schema = {"outcome": "string"} | PUT_COLUMNS
    return materialize(
        flat_map(partitioned, convert_file, input_columns, output_schema, store.threads)
    )


def count_converted_files(lake: Lake, tenders: DataFrame) -> DataFrame:
    """Return `converted_count` for each given tender that has registered converted files."""
    converted_copies = lake.read_or_empty(CONVERTED_COPIES)
    registered = _get_registered_docx(lake, tenders).join(
        converted_copies, _SIBLING_KEY, "left_semi"
    )
    return registered.groupBy("tender_id").agg(count("*").alias("converted_count"))


def process_conversion_queue(
    lake: Lake,
    location: StorageLocation,
    converter: Converter | None,
    tenders: DataFrame | None = None,
) -> DataFrame:
    """Convert the queued files, optionally only for `tenders`, and return each file's outcome."""
    outcome = col("outcome")
    queue = lake.read_or_empty(CONVERSION_QUEUE)
    if tenders is not None:
        queue = queue.join(tenders, "tender_id", "left_semi")
    classified = _classify_queued_files(lake, queue, text_only=converter is None)
    attempted = _convert(classified.filter(outcome.isNull()), location, converter)
    report = attempted.unionByName(
        classified.filter(outcome.isNotNull()), allowMissingColumns=True
    )

    # Write order matters: record the .docx as generated, register it, then dequeue its source.
    converted = attempted.filter(col("error").isNull())
    failure_columns = {
        "member_pos": lit(0),
        "file_name": col("docx_title"),
        "problem": lit("failed_conversion"),
        "error": coalesce("error", "outcome"),
    }
    failed = report.filter(
        ~outcome.isin(_CONVERTED, _TEXT_ONLY, _HAS_SIBLING)
    ).withColumns(failure_columns)
    run_concurrently(
        lake.spark,
        lambda: lake.merge(
            CONVERTED_COPIES, converted.withColumn("text_only", outcome == _TEXT_ONLY)
        ),
        lambda: lake.insert_missing(ATTACHMENT_PROBLEMS, failed),
    )
    docx_files = converted.withColumn("title", col("docx_title"))
    upkeep.add_documents(lake, docx_files, location.path_prefix)
    completed = report.filter(outcome.isin(_CONVERTED, _HAS_SIBLING))
    lake.merge(CONVERSION_QUEUE, completed.limit(0), removed=completed)

    docx_path = paths.document_path("reg_number", "docx_title", location.path_prefix)
    return report.select(
        "reg_number",
        col("title").alias("file_name"),
        "tender_id",
        "outcome",
        when(outcome.isin(_CONVERTED, _TEXT_ONLY), docx_path).alias("docx_path"),
        "size_bytes",
        "sha256",
    )


def convert_queued_docs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    prefix: str = DOCUMENT_PREFIX,
    key_prefix: str | None = None,
    object_root: str | None = None,
    converter: Converter | None = None,
) -> DataFrame:
    """Convert each .doc in conversion_queue, whichever job stored it, and register the .docx.

    The directories and prefixes must match those used to store the files. Returns each queued file
    with its `outcome`, plus the size and hash of any .docx written by this run. Files marked
    `converted` or `has_sibling` are dequeued. Files marked `text_only`, `unreadable`,
    `refused_name` or `failed_write` stay queued, and the last three outcomes are also recorded in
    attachment_problems.
    """
    lake = Lake(spark, input_dir, output_dir)
    location = storing.resolve_storage_location(lake, prefix, key_prefix, object_root)
    return process_conversion_queue(lake, location, converter)


def _get_candidate_links(lake: Lake) -> DataFrame:
    """Return .doc and archive links, plus all links of tenders missing files (flagged `waiting`)."""
    pending = storing.get_numbers_missing_files(lake).withColumn("waiting", lit(True))
    reg_numbers = catalog.get_stored_numbers(lake.read(TENDERS))
    reg_numbers = reg_numbers.join(pending.drop("tender_id"), "reg_number", "left")
    may_contain_doc = paths.is_doc("file_name") | col("route").isin(
        *paths.ARCHIVE_ROUTES
    )
    return storing.get_links_for_numbers(lake, reg_numbers).filter(
        col("waiting") | may_contain_doc
    )


def convert_doc_to_docx(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = DOCUMENT_PREFIX,
    key_prefix: str | None = None,
    object_root: str | None = None,
    converter: Converter | None = None,
) -> DataFrame:
    """Convert every top-level or archived .doc attachment to .docx, storing and registering both.

    For tenders without documents, the other files are stored too, since `store_attachments` would
    skip them afterwards. Returns each linked .doc file with its `outcome` (see `convert_queued_docs`).
    """
    lake = Lake(spark, input_dir, output_dir)
    location = storing.resolve_storage_location(lake, prefix, key_prefix, object_root)
    files = storing.describe_linked_files(lake, _get_candidate_links(lake))
    valid_files = attachments.storable_files(files, "waiting")
    files_to_store = materialize(
        valid_files.filter(col("waiting") | paths.is_doc("file_name"))
    )
    stored_files = storing.store_files(lake, files_to_store, files, location)
    default_outcome = when(col("doc_path").isNull(), FAILED_WRITE).otherwise(
        _HAS_SIBLING
    )
    return (
        files_to_store.filter(paths.is_doc("file_name"))
        .select(*FILE_KEY, "tender_id")
        .join(stored_files.select(*FILE_KEY, "doc_path"), list(FILE_KEY), "left")
        .join(
            process_conversion_queue(lake, location, converter),
            [*FILE_KEY, "tender_id"],
            "left",
        )
        .withColumn("outcome", coalesce("outcome", default_outcome))
        .drop("doc_path")
    )
