"""Resolve each tender's files from file links and the download log.

Payloads make up most of the data, and one standard form may be linked by a large share of all
tenders. Rows are therefore selected using metadata only, each payload is opened once regardless of
how many links point to it, and the joins that fan results out to links are salted to handle skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    max_by,
    octet_length,
    sha2,
    struct,
    when,
)

from tenderlake.concurrency import run_concurrently
from tenderlake.functions import paths
from tenderlake.functions.fields import first_number
from tenderlake.operators.archives import with_members
from tenderlake.operators.catalog import get_feed_numbers
from tenderlake.operators.digests import compute_ordered_digests
from tenderlake.operators.keys import keep_last
from tenderlake.operators.sequences import with_row_number
from tenderlake.operators.skew import (
    nullify_unmatched,
    fits_broadcast,
    prefilter_by_ids,
    join_payloads_by_id,
    salted_join,
)
from tenderlake.sources.download_log import with_source_file, reopen
from tenderlake.sources.folders import materialize

LINK_KEY = ("reg_number", "title")
FILE_KEY = ("reg_number", "file_name")
DOWNLOAD_ORDER = ("fetched_at", "download_id")

# A tender's files are sorted by link order. The attachment itself has member_pos 0.
FILE_ORDER = ("first_seen", "member_pos")

_SOURCE_COLUMNS = ("url", "route", "download_id", "source_file")


def filter_valid_links(raw_links: DataFrame) -> DataFrame:
    """Clean `reg_number` and `title`, and keep the links that have both and a URL."""
    cleaned_columns = {
        "reg_number": first_number("reg_number"),
        "title": paths.clean_link_title("title"),
    }
    is_valid = (
        col("reg_number").isNotNull() & (col("title") != "") & col("url").isNotNull()
    )
    return raw_links.withColumns(cleaned_columns).filter(is_valid)


def deduplicate_links(raw_links: DataFrame, *tender_columns: str) -> DataFrame:
    """Deduplicate links by `reg_number` and `title`, and add the file name and route.

    A duplicated title keeps its last URL and, as `first_seen`, its first position.
    """
    position = struct("link_pos", "link_id")
    return (
        filter_valid_links(raw_links)
        .groupBy(*LINK_KEY, *tender_columns)
        .agg(
            max_by("url", position).alias("url"),
            F.min(position).alias("first_seen"),
            count_distinct("url").alias("url_count"),
        )
        .withColumn("file_name", paths.sanitize_file_name("title"))
        .withColumn("file_extension", paths.file_extension("title"))
        .withColumn("route", paths.attachment_route(col("file_extension")))
    )


def rank_links(raw_links: DataFrame) -> DataFrame:
    """Apply `deduplicate_links` and add `link_rank`, which numbers each tender's titles from 1."""
    links = deduplicate_links(raw_links)
    feed_numbers = get_feed_numbers(raw_links)
    return with_row_number(
        links, ["reg_number"], ["first_seen"], "link_rank", feed_numbers
    )


def join_to_links(
    links: DataFrame,
    url_metadata: DataFrame,
    keys: Sequence[str] = ("url",),
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join per-URL metadata to links, salting skewed join keys."""
    return salted_join(
        links, url_metadata, keys, how, spread_by=LINK_KEY, census=census
    )


def is_successful_download() -> Column:
    """Return whether a download has HTTP status 200 and a non-null, possibly empty, payload."""
    return col("http_status").eqNullSafe(200) & col("payload").isNotNull()


def _size_and_hash(payload: Column) -> dict[str, Column]:
    return {
        "size_bytes": octet_length(payload).cast("bigint"),
        "sha256": sha2(payload, 256),
    }


def with_size_and_hash(downloads: DataFrame) -> DataFrame:
    """Replace each payload with its size and hash, which are null for failed downloads."""
    payload = when(is_successful_download(), col("payload"))
    return downloads.withColumns(_size_and_hash(payload)).drop("payload")


def latest_downloads(downloads: DataFrame) -> DataFrame:
    """Return metadata for each URL's latest successful download, without shuffling payloads."""
    metadata = with_size_and_hash(
        with_source_file(downloads).filter(is_successful_download())
    )
    aggregations = [
        max_by(name, struct(*DOWNLOAD_ORDER)).alias(name)
        for name in ("download_id", "source_file", "size_bytes", "sha256")
    ]
    return metadata.groupBy("url").agg(*aggregations)


def downloaded_links(raw_links: DataFrame, downloads: DataFrame) -> DataFrame:
    """Join deduplicated links to the id, size and hash of their latest successful download."""
    return join_to_links(
        deduplicate_links(raw_links), latest_downloads(downloads), census=raw_links
    )


def linked_payloads(
    links: DataFrame, downloads: DataFrame, kind: str = "route"
) -> DataFrame:
    """Return the latest successfully downloaded payload for each linked URL and `kind` value."""
    latest = latest_downloads(downloads).select("url", "download_id", "source_file")
    sources = materialize(links.select("url", kind).distinct().join(latest, "url"))
    return join_payloads_by_id(
        reopen(sources), sources.drop("source_file"), "download_id"
    )


def linked_sources(links: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the `latest` download for each distinct URL and route in `links`."""
    return materialize(links.select("url", "route").distinct().join(latest, "url"))


def is_archive() -> Column:
    return col("route").isin(*paths.ARCHIVE_ROUTES)


def describe_contents(sources: DataFrame) -> DataFrame:
    """Return metadata for the `linked_sources` and their archive members, without payloads.

    Scans only their source files, once. Only these downloads are hashed, and only archive
    payloads are passed downstream.
    """
    sources, payload = sources.select(*_SOURCE_COLUMNS), col("payload")
    payloads, can_broadcast = run_concurrently(
        sources.sparkSession, lambda: reopen(sources), lambda: fits_broadcast(sources)
    )
    metadata_columns = _size_and_hash(payload)
    if can_broadcast:
        matched = payloads.join(broadcast(sources), "download_id").withColumns(
            metadata_columns
        )
    else:
        hashed = prefilter_by_ids(payloads, sources, "download_id").withColumns(
            metadata_columns
        )
        pruned = nullify_unmatched(
            hashed, sources.filter(is_archive()), "download_id", "payload"
        )
        matched = pruned.join(sources.hint("shuffle_hash"), "download_id")
    files = matched.withColumn("payload", when(is_archive(), payload))
    return with_members(files).drop("member_path")


def describe_linked_contents(links: DataFrame, downloads: DataFrame) -> DataFrame:
    """Run `describe_contents` on each linked URL's latest successful download.

    The latest download with status 200 is selected without reading any payloads. Earlier
    downloads of the URL are used as a fallback only if that payload turns out to be null.
    """
    ok_responses = with_source_file(downloads).filter("http_status = 200")
    ok_responses = ok_responses.select("url", *DOWNLOAD_ORDER, "source_file")

    def describe_latest(target_links: DataFrame, candidates: DataFrame) -> DataFrame:
        latest = keep_last(candidates, ["url"], DOWNLOAD_ORDER)
        return materialize(describe_contents(linked_sources(target_links, latest)))

    contents = describe_latest(links, ok_responses)
    is_payload_missing = (col("member_pos") == 0) & col("sha256").isNull()
    missing_payloads = contents.filter(is_payload_missing)
    if missing_payloads.isEmpty():
        return contents
    urls = missing_payloads.select("url").distinct()
    attempts = materialize(
        salted_join(ok_responses, urls, ["url"], spread_by=["download_id"])
    )
    ids_with_payload = reopen(attempts).dropna().select("download_id")
    return contents.filter(~is_payload_missing).unionByName(
        describe_latest(
            missing_payloads, attempts.join(ids_with_payload, "download_id")
        )
    )


def tender_files(
    links: DataFrame, contents: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join links to their `describe_contents` rows. Archive members use their own file names."""
    files = join_to_links(links, contents, ["url", "route"], how)
    member_name = when(col("member_pos") > 0, paths.sanitize_file_name("member_name"))
    return files.withColumn("file_name", member_name.otherwise(col("file_name")))


def file_rejection_reason() -> Column:
    """Return the rejection reason for a left-joined `tender_files` row, or null if it is valid."""
    return (
        when(col("error").isNotNull(), "damaged_archive")
        .when(col("sha256").isNull(), "failed_download")
        .when(~paths.is_storable_name(col("file_name")), "refused_name")
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Return the `tender_files` rows that cannot be stored, with the reason in `problem`."""
    rejected = files.withColumn("problem", file_rejection_reason()).filter(
        col("problem").isNotNull()
    )
    return rejected.fillna(0, "member_pos")


def storable_files(files: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid `tender_files` rows, keeping the last one per tender and file name."""
    metadata_columns = (
        "tender_id",
        "title",
        *_SOURCE_COLUMNS,
        "sha256",
        *extra_columns,
    )
    valid_files = files.filter(file_rejection_reason().isNull()).select(
        *FILE_KEY, *FILE_ORDER, *metadata_columns
    )
    return keep_last(valid_files, FILE_KEY, FILE_ORDER)


def summarize_files(stored_files: DataFrame) -> DataFrame:
    """Return each tender's file count, total size and digest of file hashes ordered by name."""
    stored_files = materialize(stored_files)
    totals = stored_files.groupBy("reg_number", "tender_id").agg(
        count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes")
    )
    digests = compute_ordered_digests(
        stored_files, "reg_number", "file_name", "sha256", "content_digest"
    )
    return totals.join(digests, "reg_number")
