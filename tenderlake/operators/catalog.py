"""Catalogue lookups and builders for the rows that a load inserts.

Concurrent loads have created duplicate registration numbers. The lowest tender_id is canonical.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tenderlake.functions.fields import first_number
from tenderlake.functions.paths import (
    document_path,
    converted_docx_name,
    flatten_names,
    is_doc,
)
from tenderlake.functions.text import null_if_empty
from tenderlake.operators.keys import keep_first, with_new_ids
from tenderlake.operators.skew import salted_join
from tenderlake.sources.schemas import TENDERS
from tenderlake.vocabulary import DOCUMENT_PREFIX

AMENDABLE_COLUMNS = ("tender_name", "price", "end_date")


def get_feed_numbers(feed: DataFrame) -> DataFrame:
    """Return the cleaned reg_number of each feed row, the cheapest input for hot key detection."""
    return feed.select(first_number("reg_number").alias("reg_number"))


def deduplicate_by_number(tenders: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns from the canonical row of each reg_number."""
    projected = tenders.select("reg_number", "tender_id", *columns)
    return keep_first(projected, ["reg_number"], ["tender_id"])


def get_stored_numbers(tenders: DataFrame) -> DataFrame:
    """Return each distinct reg_number with its canonical tender_id."""
    return tenders.groupBy("reg_number").agg(F.min("tender_id").alias("tender_id"))


def get_document_status(tenders: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the result of `get_stored_numbers` with a `has_documents` flag.

    The flag is true if any tender with that reg_number has a document.
    """
    documented_ids = (
        documents.select("tender_id").distinct().withColumn("documented", lit(True))
    )
    return (
        tenders.join(documented_ids, "tender_id", "left")
        .groupBy("reg_number")
        .agg(
            F.min("tender_id").alias("tender_id"),
            (count("documented") > 0).alias("has_documents"),
        )
    )


def summarize_by_number(
    tenders: DataFrame, documents: DataFrame, *columns: str
) -> DataFrame:
    """Return `row_count`, `document_count` and the canonical row's `columns` per reg_number."""
    document_counts = documents.groupBy("tender_id").agg(count("*").alias("documents"))
    return (
        tenders.join(document_counts, "tender_id", "left")
        .groupBy("reg_number")
        .agg(
            count("*").alias("row_count"),
            zeroifnull(F.sum("documents")).alias("document_count"),
            min_by(struct(*columns), "tender_id").alias("lowest"),
        )
        .select("reg_number", "row_count", "document_count", "lowest.*")
    )


def join_documents_to_tenders(
    documents: DataFrame, tenders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the tender's reg_number to each document row."""
    reg_numbers = tenders.select("tender_id", "reg_number")
    return salted_join(
        documents, reg_numbers, ["tender_id"], how, spread_by=["document_id"]
    )


def get_first_new_records(
    accepted: DataFrame, tenders: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the first accepted record for each reg_number not yet in the catalogue."""
    stored_columns = [name for name in accepted.columns if name in TENDERS.types]
    deduplicated = keep_first(accepted.select(stored_columns), ["reg_number"], order_by)
    return deduplicated.join(get_stored_numbers(tenders), "reg_number", "left_anti")


def build_tender_rows(
    records: DataFrame, existing_ids: DataFrame, loaded_by: str
) -> DataFrame:
    """Build catalogue rows with ids above `existing_ids`.

    The records must be cleaned and unique by reg_number.
    """
    audit_columns = {"loaded_by": lit(loaded_by), "updated_at": col("fetched_at")}
    return with_new_ids(
        records.withColumns(audit_columns), "tender_id", existing_ids, ["reg_number"]
    )


def apply_amendments(tenders: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Update tenders from newer scrapes. Expects at most one scrape per tender_id.

    Nulls never overwrite existing values, and `updated_at` advances only if a value changes.
    """
    scrapes = scrapes.withColumn("tender_name", null_if_empty("tender_name"))
    scrapes = scrapes.select(
        "tender_id", struct("fetched_at", *AMENDABLE_COLUMNS).alias("scrape")
    )
    updated_at = col("updated_at")
    scrape = col("scrape")
    newer_scrape = when(updated_at.isNull() | (updated_at < scrape.fetched_at), scrape)
    updates = {
        name: coalesce(newer_scrape[name], name).alias(name)
        for name in AMENDABLE_COLUMNS
    }
    has_changed = ~struct(*updates.values()).eqNullSafe(struct(*AMENDABLE_COLUMNS))
    updates["updated_at"] = when(has_changed, scrape.fetched_at).otherwise(updated_at)
    return (
        tenders.join(scrapes, "tender_id", "left")
        .withColumns(updates)
        .select(tenders.columns)
    )


def explode_attached_files(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode attached_files into distinct rows of the given columns and a file `title`."""
    titles = explode(flatten_names("attached_files")).alias("title")
    return records.select(*columns, titles).distinct()


def join_by_number(
    files: DataFrame,
    lookup: DataFrame,
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join files or links to `lookup` on reg_number, salting hot keys by title."""
    return salted_join(
        files, lookup, ["reg_number"], how, spread_by=["title"], census=census
    )


def build_document_rows(
    files: DataFrame, existing_ids: DataFrame, prefix: str = DOCUMENT_PREFIX
) -> DataFrame:
    """Build document rows with ids above `existing_ids`.

    The files must be unique by tender_id and title.
    """
    with_paths = files.withColumn(
        "doc_path", document_path("reg_number", "title", prefix)
    )
    return with_new_ids(with_paths, "document_id", existing_ids, ["tender_id", "title"])


def find_unconverted_docs(
    candidates: DataFrame, files: DataFrame, join_key: str
) -> DataFrame:
    """Return the .doc candidates with no matching .docx in `files` for the same `join_key`."""
    doc_files = candidates.filter(is_doc("title")).withColumn(
        "docx_title", converted_docx_name("title")
    )
    docx_files = files.filter(lower("title").endswith(".docx"))
    docx_files = docx_files.select(
        join_key, col("title").alias("docx_title")
    ).distinct()
    return doc_files.join(docx_files, [join_key, "docx_title"], "left_anti")
