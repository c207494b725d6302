"""Shared steps for jobs that modify the catalogue.

Loads write `tenders` and `tender_documents`, while later stage updates write only `tender_stages`.
The two can therefore run concurrently, and a load cannot overwrite a refresh. Each step reads only
the buckets for its own registration numbers and uses the stored maximum id.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tenderlake.operators import catalog
from tenderlake.operators.keys import with_new_ids
from tenderlake.sources import name_index
from tenderlake.sources.bookmarks import Bookmark
from tenderlake.sources.folders import materialize
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import COPIED_PARTS, DOCUMENTS, TENDER_STAGES, TENDERS
from tenderlake.vocabulary import DOCUMENT_PREFIX


def used_tender_ids(lake: Lake) -> DataFrame:
    """Return rows that include the highest tender_id in use.

    Ids referenced only by orphaned documents count too, so a new tender is never linked to them.
    """
    return lake.highest_ids(TENDERS).union(
        lake.highest_ids(DOCUMENTS).select("tender_id")
    )


def add_documents(
    lake: Lake, files: DataFrame, prefix: str = DOCUMENT_PREFIX
) -> DataFrame:
    """Insert document rows for new files. `files` must be unique by tender_id and title."""
    key = ["tender_id", "title"]
    missing = files.join(
        lake.read_for(DOCUMENTS, files).select(key).distinct(), key, "left_anti"
    )
    documents = catalog.build_document_rows(
        missing, lake.highest_ids(DOCUMENTS), prefix
    )
    return lake.insert(DOCUMENTS, documents)


def update_stages(lake: Lake, tenders: DataFrame) -> None:
    """Upsert the stage columns into the catalogue. Expects one row per tender."""
    lake.adopt(TENDERS)
    lake.merge(TENDER_STAGES, tenders)


def _insert_external_tenders(lake: Lake, source_tenders: DataFrame) -> None:
    """Insert missing tenders from another catalogue, reassigning ids that are already in use."""
    existing = lake.read_for(TENDERS, source_tenders)
    missing = source_tenders.join(existing, ["reg_number", "tender_id"], "left_anti")
    missing = materialize(
        missing.join(existing.dropna(subset="loaded_by"), "reg_number", "left_anti")
    )
    if missing.isEmpty():
        return
    existing_ids = lake.read(TENDERS).select("tender_id")
    valid, conflicting = (
        missing.join(existing_ids, "tender_id", how)
        for how in ("left_anti", "left_semi")
    )
    used_ids = used_tender_ids(lake).union(missing.select("tender_id"))
    conflicting = conflicting.withColumn("loaded_by", lit("input"))
    reassigned = with_new_ids(
        conflicting, "tender_id", used_ids, ["reg_number", "tender_id"]
    )
    lake.insert(TENDERS, valid.unionByName(reassigned))
    name_index.refresh_if_needed(lake)


def sync_input_catalogue(lake: Lake) -> None:
    """Copy the input catalogue to the output: in full at first, then only new tenders."""
    source = Lake(lake.spark, lake.input_dir)
    if lake.input_dir == lake.output_dir:
        return
    bookmark = Bookmark(lake, COPIED_PARTS, source)
    if source.parts(TENDERS) == lake.parts(TENDERS):
        lake.adopt(TENDERS)
    elif bookmark.unread:
        reg_numbers = bookmark.rows().select("reg_number")
        incoming = source.read(TENDERS, reg_numbers).join(
            reg_numbers, "reg_number", "left_semi"
        )
        _insert_external_tenders(lake, incoming)
    bookmark.advance()
