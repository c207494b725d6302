"""Reports on attachment links, downloads and archive contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    min_by,
    split,
    struct,
    when,
)

from tenderlake.functions import paths
from tenderlake.functions.content import content_type, is_invalid_content
from tenderlake.operators import attachments, catalog
from tenderlake.operators.archives import unpack_archives
from tenderlake.operators.attachments import DOWNLOAD_ORDER, FILE_ORDER, LINK_KEY
from tenderlake.operators.keys import keep_last
from tenderlake.operators.sequences import with_row_number
from tenderlake.sources.folders import materialize
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import (
    DOCUMENTS,
    DOWNLOADS,
    FILE_LISTS,
    LINKS,
    MANIFEST,
    TENDERS,
    URLS_TO_REFETCH,
)
from tenderlake.vocabulary import DOCUMENT_PREFIX

_MEMBER_METADATA_COLUMNS = ("file_name", "size_bytes", "sha256", "failed")


def dedupe_attachment_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean and deduplicate links by tender and title, keeping the last URL and first position."""
    links = attachments.rank_links(Lake(spark, input_dir).read(LINKS))
    return links.select(*LINK_KEY, "url", "link_rank", "url_count")


def pending_downloads(spark: SparkSession, input_dir: str) -> DataFrame:
    """List links for reg_numbers without documents, marked 'ready', 'failed' or 'never_tried'."""
    lake = Lake(spark, input_dir)
    raw_links = lake.read(LINKS)
    document_status = catalog.get_document_status(
        lake.read(TENDERS), lake.read(DOCUMENTS)
    )
    links = catalog.join_by_number(
        attachments.deduplicate_links(raw_links),
        document_status.filter("has_documents"),
        "left_anti",
        census=catalog.get_feed_numbers(raw_links),
    )
    state = when(bool_or(attachments.is_successful_download()), "ready").otherwise(
        "failed"
    )
    downloads = lake.read(DOWNLOADS)
    attempts_by_url = downloads.groupBy("url").agg(
        state.alias("download_state"),
        count("*").alias("attempts"),
        F.max("fetched_at").alias("last_attempt_at"),
    )
    return (
        attachments.join_to_links(links, attempts_by_url, how="left", census=raw_links)
        .fillna({"download_state": "never_tried", "attempts": 0})
        .select(*LINK_KEY, *attempts_by_url.columns)
    )


def route_attachments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each link to its latest successful download, derive a file name and route by extension."""
    lake = Lake(spark, input_dir)
    raw_links = lake.read(LINKS)
    latest = attachments.latest_downloads(lake.read(DOWNLOADS))
    routed = attachments.join_to_links(
        attachments.rank_links(raw_links), latest, census=raw_links
    )
    return routed.select(
        *LINK_KEY,
        "link_rank",
        "download_id",
        "file_name",
        "file_extension",
        "route",
        "size_bytes",
        "sha256",
    )


def find_bad_downloads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find attachments that returned HTTP 200 but are empty, an error page or the wrong format.

    Validates the magic bytes of each link's latest successful download against the title's
    extension, without opening archives. Overwrites urls_to_refetch with the distinct invalid URLs.
    Returns the affected links with their download's size and detected content type.
    """
    lake = Lake(spark, input_dir, output_dir)
    raw_links = lake.read(LINKS)
    payload = col("payload")
    metadata = {
        "size_bytes": length(payload).cast("bigint"),
        "content_type": content_type(payload),
    }
    successful = (
        lake.read(DOWNLOADS)
        .filter(attachments.is_successful_download())
        .withColumns(metadata)
    )
    latest = keep_last(
        successful.select("url", *DOWNLOAD_ORDER, *metadata), ["url"], DOWNLOAD_ORDER
    )
    download_columns = ["url", "download_id", *metadata]
    invalid_downloads = materialize(
        attachments.join_to_links(
            attachments.deduplicate_links(raw_links), latest, census=raw_links
        )
        .filter(is_invalid_content(col("content_type"), col("file_extension")))
        .select(*LINK_KEY, *download_columns)
    )
    lake.replace(
        URLS_TO_REFETCH,
        invalid_downloads.groupBy(download_columns).agg(count("*").alias("link_count")),
    )
    return invalid_downloads


def _list_archive_members(
    lake: Lake, routes: tuple[str, ...], nested: bool = False
) -> DataFrame:
    links = attachments.deduplicate_links(lake.read(LINKS)).filter(
        col("route").isin(*routes)
    )
    links = materialize(links.select(*LINK_KEY, "url", "route"))
    members = unpack_archives(
        attachments.linked_payloads(links, lake.read(DOWNLOADS)), nested
    )
    metadata = {
        "file_name": paths.sanitize_file_name("member_name"),
        "failed": col("error").isNotNull(),
    }
    return attachments.join_to_links(
        links, members.withColumns(metadata), ["url", "route"]
    )


def expand_zip_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the members of ZIP attachments. A corrupt archive ends with one `failed` row."""
    members = _list_archive_members(Lake(spark, input_dir), ("zip",))
    return members.select(
        *LINK_KEY, "member_pos", "member_name", *_MEMBER_METADATA_COLUMNS
    )


def expand_rar_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the members of RAR attachments. A corrupt archive ends with one `failed` row."""
    members = _list_archive_members(Lake(spark, input_dir), ("rar",))
    return members.select(
        *LINK_KEY, "member_pos", "member_name", *_MEMBER_METADATA_COLUMNS
    )


def expand_nested_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """List archive members recursively, including nested archives at any depth."""
    members = _list_archive_members(
        Lake(spark, input_dir), paths.ARCHIVE_ROUTES, nested=True
    )
    depth = F.size(split("member_path", "/")).alias("depth")
    return members.select(*LINK_KEY, "member_path", depth, *_MEMBER_METADATA_COLUMNS)


def _get_readable_files(lake: Lake) -> DataFrame:
    """Return the downloaded attachments and their readable archive members."""
    downloads = lake.read(DOWNLOADS)
    links = materialize(
        attachments.deduplicate_links(lake.read(LINKS)).drop("url_count")
    )
    top_level_files = attachments.join_to_links(
        links, attachments.latest_downloads(downloads)
    )
    archives = links.filter(col("route").isin(*paths.ARCHIVE_ROUTES))
    unpacked = unpack_archives(attachments.linked_payloads(archives, downloads))
    members = attachments.tender_files(archives, unpacked.filter(col("error").isNull()))
    return members.unionByName(
        top_level_files.withColumn("member_pos", lit(0)), allowMissingColumns=True
    )


def attachment_manifest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each tender's file names in order, with every archive followed by its members.

    Writes one row per file to tender_files and one array per tender to tender_file_lists.
    """
    lake = Lake(spark, input_dir, output_dir)
    archive_title = when(col("member_pos") > 0, col("title")).alias("archive_title")
    files = _get_readable_files(lake).filter(col("file_name") != "")
    files = materialize(
        files.select("reg_number", *FILE_ORDER, "file_name", archive_title)
    )
    manifest = lake.replace(
        MANIFEST, with_row_number(files, ["reg_number"], FILE_ORDER, "file_pos")
    )
    names = array_sort(collect_list(struct("file_pos", "file_name"))).file_name
    lake.replace(
        FILE_LISTS, manifest.groupBy("reg_number").agg(names.alias("file_names"))
    )
    return manifest


def storage_by_file_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize storage usage by file type for top-level attachments and archive members."""
    group_keys = ["origin", "file_type"]
    files = _get_readable_files(Lake(spark, input_dir)).select(
        when(col("member_pos") > 0, col("route"))
        .otherwise("attachment")
        .alias("origin"),
        paths.file_type(col("file_name")).alias("file_type"),
        "reg_number",
        "sha256",
        "size_bytes",
    )
    content_keys = [*group_keys, "sha256", "size_bytes"]
    size = col("size_bytes")
    # Grouping sets compute each group's distinct payloads and distinct tenders in a single pass.
    grouped = files.groupingSets(
        [content_keys, [*group_keys, "reg_number"]], *content_keys, "reg_number"
    )
    return (
        grouped.agg(count("*").alias("copies"))
        .groupBy(group_keys)
        .agg(
            F.sum(when(size.isNotNull(), col("copies"))).alias("file_count"),
            count("reg_number").alias("tender_count"),
            F.sum(size * col("copies")).alias("total_bytes"),
            F.max(size).alias("max_bytes"),
            F.sum(size).alias("distinct_bytes"),
        )
    )


def duplicate_payloads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find byte-identical attachments and the storage that deduplicating them would save."""
    lake = Lake(spark, input_dir)
    return (
        attachments.downloaded_links(lake.read(LINKS), lake.read(DOWNLOADS))
        .filter(col("size_bytes") > 0)
        .groupBy("sha256", "size_bytes")
        .agg(
            count("*").alias("file_count"),
            count_distinct("reg_number").alias("tender_count"),
            F.min("reg_number").alias("first_number"),
        )
        .filter(col("file_count") > 1)
        .withColumn("saved_bytes", col("size_bytes") * (col("file_count") - 1))
    )


def docx_backlog(
    spark: SparkSession, input_dir: str, *, prefix: str = DOCUMENT_PREFIX
) -> DataFrame:
    """List the registered .doc files that lack a .docx version, with source and target paths."""
    lake = Lake(spark, input_dir)
    word_files = lake.read(DOCUMENTS).filter(
        paths.file_extension("title").isin("doc", "docx")
    )
    titles = (
        catalog.join_documents_to_tenders(word_files, lake.read(TENDERS))
        .groupBy("reg_number", "title")
        .agg(min_by("doc_path", "document_id").alias("source_path"))
    )
    target_path = paths.document_path("reg_number", "docx_title", prefix).alias(
        "target_path"
    )
    backlog = catalog.find_unconverted_docs(titles, titles, "reg_number")
    return backlog.select(
        "reg_number", "title", "docx_title", "source_path", target_path
    )


def reconcile_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find tenders that have registered documents but are missing some of their linked files."""
    lake = Lake(spark, input_dir)
    links = attachments.filter_valid_links(lake.read(LINKS))
    documents = catalog.join_documents_to_tenders(
        lake.read(DOCUMENTS), lake.read(TENDERS)
    )
    is_linked = col("linked")
    is_registered = col("registered")
    name = col("name")
    return (
        links.select(*LINK_KEY, lit(True).alias("linked"))
        .union(documents.select(*LINK_KEY, lit(False)))
        .groupBy("reg_number", paths.sanitize_file_name("title").alias("name"))
        .agg(
            bool_or(is_linked).alias("linked"), bool_or(~is_linked).alias("registered")
        )
        .filter(name != "")
        .groupBy("reg_number")
        .agg(
            count_if(is_linked).alias("linked_count"),
            count_if(is_registered).alias("registered_count"),
            count_if(~is_registered).alias("missing_count"),
            count_if(~is_linked).alias("extra_count"),
            F.min(when(~is_registered, name)).alias("first_missing"),
        )
        .filter((col("registered_count") > 0) & (col("missing_count") > 0))
    )
