"""Jobs that upload attachments to the object store and register them.

Objects are written first, and document rows last in a single write. An interrupted run therefore
leaves no row without its object, and the next run picks up the same pending tenders.

Files are selected by metadata and deduplicated by content hash. Each unique file is uploaded once
by the task that reads and extracts its download; duplicates are copied within the store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, left, length, lit, struct

from tenderlake.concurrency import run_concurrently
from tenderlake.functions import paths
from tenderlake.operators import attachments, catalog
from tenderlake.operators.archives import read_contents_at
from tenderlake.operators.keys import keep_first
from tenderlake.operators.payloads import flat_map
from tenderlake.operators.skew import join_payloads_by_id, salted_join
from tenderlake.plans import upkeep
from tenderlake.sources.download_log import reopen
from tenderlake.sources.folders import materialize
from tenderlake.sources.lake import Lake
from tenderlake.sources.objects import PUT_COLUMNS, StorageLocation, ObjectStore
from tenderlake.sources.schemas import (
    ATTACHMENT_PROBLEMS,
    CONVERSION_QUEUE,
    DOCUMENTS,
    DOWNLOADS,
    LINKS,
    STORED_FILES,
    TENDERS,
)
from tenderlake.vocabulary import DOCUMENT_PREFIX

FAILED_WRITE = "failed_write"

# Schema of a file to write: its tender, position in the download, object `key` and content hash.
_TARGET_COLUMNS = {
    "tender_id": "bigint",
    "member_pos": "int",
    **dict.fromkeys(
        ("reg_number", "file_name", "title", "url", "key", "content"), "string"
    ),
}


def resolve_storage_location(
    lake: Lake, prefix: str, key_prefix: str | None, object_root: str | None
) -> StorageLocation:
    """Resolve where files are stored, defaulting to their doc_path under the output directory."""
    key_prefix = prefix if key_prefix is None else key_prefix
    return StorageLocation(str(object_root or lake.output_dir), key_prefix, prefix)


def get_numbers_missing_files(
    lake: Lake, numbers: DataFrame | None = None
) -> DataFrame:
    """Return reg_number and tender_id of tenders with no documents or an unresolved failed write.

    Passing `numbers` prunes the reads; the result is then only guaranteed for those numbers.
    """
    tenders = lake.read(TENDERS, numbers)
    documents = lake.read_or_empty(DOCUMENTS, None if numbers is None else tenders)
    status = catalog.get_document_status(tenders, documents)
    pending = status.filter(~col("has_documents")).select("reg_number", "tender_id")
    if not lake.exists(ATTACHMENT_PROBLEMS):
        return pending
    registered = documents.select(
        "tender_id", col("title").alias("file_name")
    ).distinct()
    failed = lake.read(ATTACHMENT_PROBLEMS, numbers).filter(
        col("problem") == FAILED_WRITE
    )
    unresolved = failed.join(registered, registered.columns, "left_anti")
    return pending.union(unresolved.select(pending.columns)).distinct()


def get_links_for_numbers(lake: Lake, numbers: DataFrame) -> DataFrame:
    """Return deduplicated links joined to `numbers` on registration number."""
    raw_links = lake.read(LINKS)
    links = attachments.deduplicate_links(raw_links)
    link_numbers = catalog.get_feed_numbers(raw_links)
    return catalog.join_by_number(links, numbers, census=link_numbers)


def _upload(targets: DataFrame, store: ObjectStore, *group_columns: str) -> DataFrame:
    """Upload targets, opening each source download once per distinct value of `group_columns`."""

    def upload_batch(
        route: str, payload: bytes, batch_targets: list[dict]
    ) -> list[tuple]:
        targets_by_position, results = {}, []
        for target in batch_targets:
            targets_by_position.setdefault(target["member_pos"], []).append(target)
        for position, content in read_contents_at(route, payload, targets_by_position):
            for target in targets_by_position[position]:
                content.seek(0)
                results.append((*target.values(), *store.put(target["key"], content)))
        return results

    batches = materialize(
        targets.groupBy("download_id", "source_file", "route", *group_columns)
        .agg(collect_list(struct(*_TARGET_COLUMNS)).alias("targets"))
        .drop(*group_columns)
    )
    payloads = join_payloads_by_id(reopen(batches), batches, "download_id")
    inputs = ["route", "payload", "targets"]
    outputs = _TARGET_COLUMNS | PUT_COLUMNS
    return materialize(
        flat_map(payloads, upload_batch, inputs, outputs, store.threads).select(
            *outputs
        )
    )


def _copy(targets: DataFrame, store: ObjectStore) -> DataFrame:
    """Copy each target from its `original` key within the store. No bytes pass through Spark."""

    def copy_object(source_key: str, target_key: str) -> list[tuple]:
        return [(store.copy(source_key, target_key),)]

    # Rows are small but expensive to process, so the partition count must not depend on data size.
    num_partitions = targets.sparkSession.sparkContext.defaultParallelism
    repartitioned = targets.repartition(num_partitions, "key")
    copied = flat_map(
        repartitioned,
        copy_object,
        ["original", "key"],
        {"error": "string"},
        store.threads,
    )
    return materialize(copied.select(*_TARGET_COLUMNS, *PUT_COLUMNS))


def write_files(
    files: DataFrame, location: StorageLocation
) -> tuple[DataFrame, DataFrame]:
    """Write files to the object store. Returns the stored files and the failed writes.

    If the first upload for a content hash fails, its duplicates are uploaded individually.
    """
    store = ObjectStore(files.sparkSession, location.root)
    key = paths.document_path("reg_number", "file_name", location.key_prefix)
    targets = files.withColumns({"key": key, "content": col("sha256")})
    targets = targets.select(*_TARGET_COLUMNS, "download_id", "source_file", "route")
    uploaded = _upload(keep_first(targets, ["content"], ["download_id", "key"]), store)

    originals = uploaded.select("content", col("key").alias("original"), *PUT_COLUMNS)
    duplicates = salted_join(targets, originals, ["content"], spread_by=["key"])
    duplicates = duplicates.filter("key != original")
    copied, all_uploads_succeeded = run_concurrently(
        files.sparkSession,
        lambda: _copy(duplicates.filter("error IS NULL"), store),
        uploaded.filter("error IS NOT NULL").isEmpty,
    )
    results = uploaded.union(copied)
    if not all_uploads_succeeded:
        results = results.union(
            _upload(duplicates.filter("error IS NOT NULL"), store, "reg_number")
        )
    doc_path = paths.document_path("reg_number", "file_name", location.path_prefix)
    stored = results.filter(col("error").isNull()).withColumn("doc_path", doc_path)
    failed = results.filter(col("error").isNotNull()).withColumn(
        "problem", lit(FAILED_WRITE)
    )
    return stored.select(STORED_FILES.columns), failed


def record_problems(lake: Lake, files: DataFrame, failed_writes: DataFrame) -> None:
    """Record rejected files and failed writes in attachment_problems."""
    problems = attachments.rejected_files(files).unionByName(
        failed_writes, allowMissingColumns=True
    )
    lake.insert_missing(ATTACHMENT_PROBLEMS, problems)


def describe_linked_files(lake: Lake, links: DataFrame) -> DataFrame:
    """Return metadata for every linked file, including invalid ones."""
    links = materialize(links.drop("url_count"))
    metadata = attachments.describe_linked_contents(links, lake.read(DOWNLOADS))
    return attachments.tender_files(links, metadata, "left")


def _queue_for_conversion(lake: Lake, stored: DataFrame) -> None:
    """Enqueue new .doc files with no .docx version, and dequeue those that now have one."""
    all_files = lake.read_for(DOCUMENTS, stored).union(DOCUMENTS.conform(stored))
    doc_name = left("title", length("title") - 1)
    is_converted = paths.is_doc(doc_name) & (
        paths.converted_docx_name(doc_name) == col("title")
    )
    to_dequeue = stored.filter(is_converted).withColumn("title", doc_name)
    lake.merge(
        CONVERSION_QUEUE,
        catalog.find_unconverted_docs(stored, all_files, "tender_id"),
        to_dequeue,
    )


def store_files(
    lake: Lake,
    selected: DataFrame,
    files: DataFrame,
    location: StorageLocation,
    keep_hashes: bool = False,
) -> DataFrame:
    """Write and register the `selected` subset of `files`, recording rejections and failed writes.

    With `keep_hashes`, sizes and hashes are upserted into stored_files before registration.
    """
    stored, failed = write_files(selected, location)
    documents = stored.withColumnRenamed("file_name", "title")
    write_tasks = [
        lambda: record_problems(lake, files, failed),
        lambda: _queue_for_conversion(lake, documents),
    ]
    if keep_hashes:
        write_tasks.append(lambda: lake.merge(STORED_FILES, stored))
    run_concurrently(lake.spark, *write_tasks)
    upkeep.add_documents(lake, documents, location.path_prefix)
    return stored


def store_links(
    lake: Lake, links: DataFrame, location: StorageLocation, keep_hashes: bool = False
) -> DataFrame:
    """Store, register and return the linked files. Links must be distinct and have a tender_id."""
    files, _ = run_concurrently(
        lake.spark,
        lambda: describe_linked_files(lake, links),
        lambda: lake.adopt(DOCUMENTS),
    )
    selected = materialize(attachments.storable_files(files))
    return store_files(lake, selected, files, location, keep_hashes)


def store_attachments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = DOCUMENT_PREFIX,
    key_prefix: str | None = None,
    object_root: str | None = None,
) -> DataFrame:
    """Store and register the downloads of tenders without documents. Returns the stored files.

    Archives are stored and also extracted, one level deep. Failed downloads, corrupt archives,
    rejected file names and failed writes go to attachment_problems without affecting other files.
    Stored .doc files with no .docx version go to conversion_queue.

    A file is registered as `prefix` + reg_number + '/' + name. It is stored under `object_root`
    (default: the output directory), with `key_prefix`, if given, replacing `prefix` in its key.
    """
    lake = Lake(spark, input_dir, output_dir)
    links = get_links_for_numbers(lake, get_numbers_missing_files(lake))
    return store_links(
        lake, links, resolve_storage_location(lake, prefix, key_prefix, object_root)
    )
