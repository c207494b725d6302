"""Streaming job for the download log, and file storage logic shared with the page stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tenderlake.concurrency import run_concurrently
from tenderlake.operators import attachments, catalog
from tenderlake.operators.attachments import DOWNLOAD_ORDER, FILE_KEY
from tenderlake.operators.keys import keep_last
from tenderlake.operators.skew import broadcast_if_small
from tenderlake.plans import storing
from tenderlake.sources.folders import materialize
from tenderlake.sources.lake import Lake
from tenderlake.sources.objects import StorageLocation
from tenderlake.sources.schemas import (
    AWAITED_LINKS,
    CONVERSION_QUEUE,
    DOCUMENTS,
    SEEN_DOWNLOADS,
    STORED_FILES,
    UNWRITTEN_NUMBERS,
    Table,
)
from tenderlake.sources.url_index import UrlIndex
from tenderlake.streaming.runner import run_batches
from tenderlake.vocabulary import DOCUMENT_PREFIX


def _select_preferred_downloads(downloads: DataFrame) -> DataFrame:
    """Return the latest successful download per URL, falling back to the latest failure."""
    return keep_last(downloads, ["url"], [col("sha256").isNotNull(), *DOWNLOAD_ORDER])


def record_downloads(lake: Lake, downloads: DataFrame) -> None:
    """Persist the feed locations of a batch's downloads, since their links may arrive later."""
    lake.insert_missing(
        SEEN_DOWNLOADS, _select_preferred_downloads(SEEN_DOWNLOADS.conform(downloads))
    )


def find_numbers_for_downloads(lake: Lake, downloads: DataFrame) -> DataFrame:
    return UrlIndex(AWAITED_LINKS).numbers(lake, downloads)


def _describe_contents(sources: DataFrame) -> DataFrame:
    """Return file metadata. Sizes and hashes were saved on arrival, so only archives are reread."""
    is_downloaded_archive = attachments.is_archive() & col("sha256").isNotNull()
    standalone_files = sources.filter(~is_downloaded_archive).withColumn(
        "member_pos", lit(0)
    )
    archive_members = attachments.describe_contents(
        sources.filter(is_downloaded_archive)
    )
    return standalone_files.unionByName(archive_members, allowMissingColumns=True)


def _register_documents(
    lake: Lake, stored: DataFrame, superseded: DataFrame, prefix: str
) -> None:
    join_keys = ["tender_id", "title"]
    affected = stored.select(join_keys).union(superseded.select(join_keys))
    # Few of these files are already registered; materialize them to scan the large table only once.
    existing = materialize(
        lake.read_for(DOCUMENTS, affected).join(affected, join_keys, "left_semi")
    )
    unregistered = stored.join(existing, join_keys, "left_anti")
    new_documents = catalog.build_document_rows(
        unregistered, lake.highest_ids(DOCUMENTS), prefix
    )
    lake.merge(
        DOCUMENTS, new_documents, existing.join(superseded, join_keys, "left_semi")
    )


def sync_files_for_numbers(
    lake: Lake, numbers: DataFrame, location: StorageLocation
) -> None:
    """Recompute the expected files for these registration numbers and write only the changes.

    Numbers with a previously failed write are also included until the write succeeds.
    """
    numbers = numbers.union(lake.read_or_empty(UNWRITTEN_NUMBERS))
    numbers = broadcast_if_small(materialize(numbers.distinct()))

    def read_for_numbers(table: Table) -> DataFrame:
        return lake.read_or_empty(table, numbers).join(
            numbers, "reg_number", "left_semi"
        )

    def rename_to_title(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("file_name", "title")

    links, existing = run_concurrently(
        lake.spark,
        lambda: materialize(read_for_numbers(AWAITED_LINKS)),
        lambda: materialize(read_for_numbers(STORED_FILES)),
    )
    seen_downloads = lake.read_for(SEEN_DOWNLOADS, links)
    sources = attachments.linked_sources(
        links, _select_preferred_downloads(seen_downloads)
    )
    files = materialize(attachments.tender_files(links, _describe_contents(sources)))
    expected = attachments.storable_files(files)
    changed, superseded = run_concurrently(
        lake.spark,
        lambda: materialize(
            expected.join(existing, [*FILE_KEY, "sha256"], "left_anti")
        ),
        lambda: materialize(existing.join(expected, list(FILE_KEY), "left_anti")),
    )
    stored, failed = storing.write_files(changed, location)

    unchanged = existing.join(
        stored.unionByName(superseded), list(FILE_KEY), "left_anti"
    )
    current_files = rename_to_title(unchanged.unionByName(stored))
    unconverted = catalog.find_unconverted_docs(
        current_files, current_files, "tender_id"
    )
    run_concurrently(
        lake.spark,
        lambda: _register_documents(
            lake,
            rename_to_title(stored),
            rename_to_title(superseded),
            location.path_prefix,
        ),
        lambda: storing.record_problems(lake, files, failed),
        lambda: lake.exchange(
            CONVERSION_QUEUE,
            read_for_numbers(CONVERSION_QUEUE),
            materialize(unconverted),
        ),
    )
    # Update these two tables last, since they determine what work remains after a restart.
    lake.merge(STORED_FILES, stored, superseded)
    if lake.exists(UNWRITTEN_NUMBERS) or not failed.isEmpty():
        lake.replace(UNWRITTEN_NUMBERS, failed.select("reg_number").distinct())


def retry_failed_writes(lake: Lake, location: StorageLocation) -> None:
    """Retry failed writes at startup, even if no new batch is available."""
    failed_numbers = lake.read_or_empty(UNWRITTEN_NUMBERS)
    if not failed_numbers.isEmpty():
        sync_files_for_numbers(lake, failed_numbers, location)


def summarize_stored_files(lake: Lake) -> DataFrame:
    """Return the count, total size and combined digest of stream-stored files per number."""
    return attachments.summarize_files(lake.read_or_empty(STORED_FILES))


def stream_store_attachments(
    downloads: DataFrame,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = DOCUMENT_PREFIX,
    key_prefix: str | None = None,
    object_root: str | None = None,
    keep_running: bool = False,
    every: str = "1 hour",
) -> DataFrame:
    """Store and register attachments as downloads arrive, with the same result as the batch job.

    `downloads` must come from `read_feed`. Links of tenders without documents are snapshotted on
    the first run, so storing a tender's first file does not exclude its later ones. A newer
    download overwrites its files and unregisters any it no longer contains. Failed writes are
    retried on every batch and at startup. Returns the file count, total size and combined digest
    per registration number.
    """
    lake = Lake(downloads.sparkSession, input_dir, output_dir)
    location = storing.resolve_storage_location(lake, prefix, key_prefix, object_root)
    if not lake.exists(AWAITED_LINKS):
        pending_numbers = storing.get_numbers_missing_files(lake)
        lake.replace(
            AWAITED_LINKS, storing.get_links_for_numbers(lake, pending_numbers)
        )

    def process_batch(batch: DataFrame) -> None:
        record_downloads(lake, batch)
        sync_files_for_numbers(lake, find_numbers_for_downloads(lake, batch), location)

    retry_failed_writes(lake, location)
    hashed_downloads = attachments.with_size_and_hash(downloads)
    run_batches(
        hashed_downloads,
        lake,
        "store_attachments",
        process_batch,
        every if keep_running else None,
    )
    return summarize_stored_files(lake)
