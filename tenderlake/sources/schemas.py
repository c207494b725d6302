"""Definitions of all tables the jobs read or write. Schemas are explicit, never inferred."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

MONEY = "decimal(20,2)"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and primary key.

    Snapshots are partitioned by a hash of the lookup column `bucket_by` and by the year of the
    date column `year_of`. The maximum of each column in `ids` is stored with the snapshot. On read,
    the columns of an `overlay` row override those of the base row with the same key.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    year_of: str | None = None
    ids: tuple[str, ...] = ()
    overlay: "Table | None" = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast `df` to this schema, dropping extra columns and filling missing ones with null."""
        input_columns = set(df.columns)
        return df.selectExpr(
            [
                f"CAST({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
                for name, data_type in self.types.items()
            ]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(spark.range(0).limit(0))

    def with_flag(self, name: str) -> "Table":
        return replace(self, types={**self.types, name: "boolean"})


def _strings(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _bigints(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


# Raw crawler feeds. Rows may be delivered more than once, as exact duplicates.

PAGES = Table(
    "portal_pages",
    {
        "fetch_id": "bigint",
        "fetched_at": "timestamp",
        "url": "string",
        "http_status": "int",
        "html": "string",
    },
    key=("fetch_id",),
)
CARD_FIELDS = _strings(
    "reg_number", "stage", "price", "date_placed", "date_end", "law", "method_extended"
)
DETAIL_FIELDS = {
    **_strings("method_name", "law_and_method", "description", "customer"),
    **_strings(
        "platform",
        "platform_url",
        "deadline",
        "date_summing_up",
        "contract_enforcement",
    ),
}
RAW_TENDERS = Table(
    "raw_tenders",
    {
        "record_id": "bigint",
        "fetched_at": "timestamp",
        **CARD_FIELDS,
        **DETAIL_FIELDS,
        "attached_files": "array<array<string>>",
        "method_code": "string",
        "okpd2_codes": "array<string>",
    },
    key=("record_id",),
)
OBSERVATIONS = Table(
    "stage_observations",
    {
        "observation_id": "bigint",
        "fetched_at": "timestamp",
        **_strings("reg_number", "law", "date_placed", "stage"),
    },
    key=("observation_id",),
)
LINKS = Table(
    "attachment_links",
    {
        "link_id": "bigint",
        "reg_number": "string",
        "link_pos": "int",
        **_strings("title", "url"),
    },
    key=("link_id",),
)
DOWNLOADS = Table(
    "attachment_blobs",
    {
        "download_id": "bigint",
        "fetched_at": "timestamp",
        "url": "string",
        "http_status": "int",
        "payload": "binary",
    },
    key=("download_id",),
)

# Catalogue tables.

TENDER_FIELDS = {
    **_strings(
        "reg_number", "tender_name", "customer_name", "platform_name", "platform_url"
    ),
    "price": MONEY,
    "placement_date": "date",
    "end_date": "date",
    **_bigints("law_id", "stage_id", "method_id"),
    "method_extended": "string",
    "security_pct": "decimal(12,4)",
    "deadline_days": "int",
}
# Lineage columns; null for rows loaded by external systems. A restarted job uses them to find
# its partially processed tenders.
_PROVENANCE = {
    "loaded_by": "string",
    "fetched_at": "timestamp",
    **_bigints("record_id", "fetch_id"),
    "card_pos": "int",
    "detail_url": "string",
    "stage_observation_id": "bigint",
}
LOADED_TENDERS = Table(
    "tenders",
    {
        "tender_id": "bigint",
        **TENDER_FIELDS,
        "method_code": "string",
        "okpd2_codes": "array<string>",
        "updated_at": "timestamp",
        "stage_observed_at": "timestamp",
        **_PROVENANCE,
    },
    key=("tender_id",),
    bucket_by="reg_number",
    year_of="placement_date",
    ids=("tender_id",),
)
# Stage updates applied after loading. `given` is the baseline from before stream tracking began.
TENDER_STAGES = Table(
    "tender_stages",
    {
        "reg_number": "string",
        **_bigints("tender_id", "stage_id", "stage_observation_id"),
        "stage_observed_at": "timestamp",
        "given": "struct<stage_id: bigint, stage_observed_at: timestamp>",
    },
    key=("reg_number", "tender_id"),
    bucket_by="reg_number",
)
TENDERS = replace(LOADED_TENDERS, overlay=TENDER_STAGES)
NAME_INDEX = Table(
    "name_index",
    _strings("start", "word", "reg_number"),
    key=("word", "reg_number"),
    bucket_by="start",
)
DOCUMENTS = Table(
    "tender_documents",
    {**_bigints("document_id", "tender_id"), **_strings("title", "doc_path")},
    key=("document_id",),
    bucket_by="tender_id",
    ids=("document_id", "tender_id"),
)
SEARCHES = Table(
    "saved_searches",
    {
        "search_id": "bigint",
        "search_text": "string",
        **dict.fromkeys(
            ("law_names", "stage_names", "method_families"), "array<string>"
        ),
        "min_price": MONEY,
        "max_price": MONEY,
        "placed_from": "date",
        "closes_from": "date",
        "it_only": "boolean",
    },
    key=("search_id",),
)
WORD_FORMS = Table(
    "word_forms",
    {"form_id": "bigint", **_strings("word_form", "lemma")},
    key=("form_id",),
)
LAWS = Table("federal_laws", {"law_id": "bigint", "law": "string"}, key=("law_id",))
STAGES = Table(
    "purchase_stages", {"stage_id": "bigint", "stage": "string"}, key=("stage_id",)
)
METHODS = Table(
    "purchase_methods",
    {"method_id": "bigint", **_strings("alt_name", "method_family")},
    key=("method_id",),
)
METHOD_CODES = Table(
    "method_codes",
    _strings("method_code", "law", "method_family"),
    key=("method_code", "law", "method_family"),
)

# Quarantine tables: rejected rows and their rejection reasons.

REJECTED_RECORDS = Table(
    "rejected_records",
    {**RAW_TENDERS.types, "reject_reason": "string"},
    key=("record_id",),
    bucket_by="record_id",
)
_CARD = {
    "fetch_id": "bigint",
    "card_pos": "int",
    "fetched_at": "timestamp",
    **CARD_FIELDS,
    "detail_url": "string",
}
REJECTED_CARDS = Table(
    "rejected_cards",
    {**_CARD, **DETAIL_FIELDS, "reject_reason": "string"},
    key=("fetch_id", "card_pos", "reject_reason"),
    bucket_by="fetch_id",
)
REJECTED_OBSERVATIONS = Table(
    "rejected_observations",
    {**OBSERVATIONS.types, "reject_reason": "string"},
    key=("observation_id",),
    bucket_by="observation_id",
)
DAMAGED_LINES = Table(
    "damaged_lines", _strings("source_file", "line"), key=("source_file", "line")
)
INVALID_SEARCHES = Table(
    "invalid_searches",
    {"search_id": "bigint", **_strings("label_kind", "unknown_label")},
    key=("search_id", "label_kind", "unknown_label"),
)
ATTACHMENT_PROBLEMS = Table(
    "attachment_problems",
    {
        "tender_id": "bigint",
        **_strings("reg_number", "title", "url"),
        "member_pos": "int",
        **_strings("file_name", "problem", "error"),
    },
    key=("reg_number", "title", "member_pos", "problem"),
    bucket_by="reg_number",
)

# Job output tables.

ACCEPTED_RECORDS = Table("accepted_records", RAW_TENDERS.types, key=("record_id",))
SAVED_PAGES = Table(
    "saved_pages",
    {
        "path": "string",
        "fetch_id": "bigint",
        "fetch_date": "date",
        "size_bytes": "bigint",
        "html": "string",
    },
    key=("path",),
)
CURRENT_PAGES = Table(
    "current_pages",
    {"url": "string", "fetch_id": "bigint", "fetched_at": "timestamp"}
    | _strings("html", "page_kind"),
    key=("url",),
    partition_by=("page_kind",),
)
CATALOG_EXPORT = Table(
    "catalog_export",
    {
        "tender_id": "bigint",
        **_strings("reg_number", "tender_name"),
        "price": MONEY,
        "placement_date": "date",
        **_strings("law", "stage", "method_family"),
        "document_count": "bigint",
        "placement_year": "int",
    },
    key=("tender_id",),
    partition_by=("placement_year",),
)
# Not all databases support arrays, so the classifier codes are serialized as JSON.
DATABASE_TENDERS = Table(
    "tenders",
    {
        name: data_type
        for name, data_type in TENDERS.types.items()
        if name not in _PROVENANCE
    }
    | _strings("okpd2_codes"),
    key=("tender_id",),
)
STAGE_HISTORY = Table(
    "stage_history",
    {
        "reg_number": "string",
        "period_no": "int",
        "stage_id": "bigint",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "observation_count": "bigint",
    },
    key=("reg_number", "period_no"),
)
MANIFEST = Table(
    "tender_files",
    {
        "reg_number": "string",
        "file_pos": "int",
        **_strings("file_name", "archive_title"),
    },
    key=("reg_number", "file_pos"),
)
FILE_LISTS = Table(
    "tender_file_lists",
    {"reg_number": "string", "file_names": "array<string>"},
    key=("reg_number",),
)
STORED_FILES = Table(
    "stored_files",
    {
        **_strings("reg_number", "file_name"),
        "tender_id": "bigint",
        "doc_path": "string",
        "size_bytes": "bigint",
        "sha256": "string",
    },
    key=("reg_number", "file_name"),
    bucket_by="reg_number",
)
CONVERSION_QUEUE = Table(
    "conversion_queue",
    {"tender_id": "bigint", **_strings("reg_number", "title", "doc_path", "sha256")},
    key=("tender_id", "title"),
    bucket_by="reg_number",
)
CONVERTED_COPIES = Table(
    "converted_copies",
    {**_strings("reg_number", "docx_title", "source_sha256"), "text_only": "boolean"},
    key=("reg_number", "docx_title"),
)
URLS_TO_REFETCH = Table(
    "urls_to_refetch",
    {
        **_strings("url", "content_type"),
        **_bigints("download_id", "size_bytes", "link_count"),
    },
    key=("url",),
)
STORE_FINDINGS = Table(
    "object_store_findings",
    {**_strings("doc_path", "finding"), **_bigints("size_bytes", "document_count")},
    key=("doc_path",),
)
NUMBER_FILTER = Table(
    "known_number_filter",
    {**_bigints("shard", "shard_count"), "bitmap": "binary"},
    key=("shard",),
)
TOPICS = Table(
    "tender_topics",
    {"topic_id": "int", "topic_words": "string", "tender_count": "bigint"},
    key=("topic_id",),
)
MODEL_QUALITY = Table(
    "model_quality",
    {
        **_strings("model", "model_path", "metric"),
        "value": "double",
        "held_out_rows": "bigint",
    },
    key=("model_path", "metric"),
)

# Streaming output tables and state persisted between micro-batches.

SEARCH_ALERTS = Table(
    "search_alerts",
    {
        "search_id": "bigint",
        "reg_number": "string",
        "record_id": "bigint",
        "matched_at": "timestamp",
        "price": MONEY,
        "end_date": "date",
    },
    key=("search_id", "reg_number"),
    bucket_by="reg_number",
)
STAGE_NOTICES = Table(
    "stage_notices",
    {
        "observation_id": "bigint",
        "reg_number": "string",
        **_bigints("from_stage_id", "to_stage_id"),
        "changed_at": "timestamp",
    },
    key=("observation_id",),
)
CRAWL_HEALTH = Table(
    "crawl_health",
    {
        "window_start": "timestamp",
        "page_kind": "string",
        **_bigints(
            "fetch_count",
            "good_count",
            "throttled_count",
            "timeout_count",
            "good_bytes",
        ),
    },
    key=("window_start", "page_kind"),
)
LAST_STAGES = Table(
    "last_stages",
    {
        "reg_number": "string",
        "fetched_at": "timestamp",
        **_bigints("observation_id", "stage_id"),
    },
    key=("reg_number",),
    bucket_by="reg_number",
)
WATCHED_TENDERS = Table("watched_tenders", TENDERS.types, key=("tender_id",))
SEEN_POLLS = Table(
    "seen_polls",
    {**LAST_STAGES.types, "law": "string", "placed": "date"},
    key=("observation_id",),
    bucket_by="reg_number",
)
SEEN_CARDS = Table(
    "seen_cards",
    {**_CARD, "number": "string"},
    key=("fetch_id", "card_pos"),
    bucket_by="number",
)
SEEN_DETAILS = Table(
    "seen_details",
    {
        "fetch_id": "bigint",
        "fetched_at": "timestamp",
        "url": "string",
        **DETAIL_FIELDS,
        **_strings("platform_44", "platform_url_44"),
    },
    key=("fetch_id",),
    bucket_by="url",
)
AWAITED_LINKS = Table(
    "awaited_links",
    {
        **_strings("reg_number", "title", "url", "file_name", "route"),
        "first_seen": "struct<link_pos: int, link_id: bigint>",
        "tender_id": "bigint",
    },
    key=("reg_number", "title"),
    bucket_by="reg_number",
)
SEEN_LISTINGS = Table(
    "seen_listings",
    {
        "fetch_id": "bigint",
        "fetched_at": "timestamp",
        "url": "string",
        "links": "array<struct<title: string, url: string>>",
    },
    key=("fetch_id",),
    bucket_by="url",
)
# Records each download's location in the feed. The payload is not copied.
SEEN_DOWNLOADS = Table(
    "seen_downloads",
    {
        **_bigints("download_id", "size_bytes"),
        "fetched_at": "timestamp",
        **_strings("url", "sha256", "source_file"),
    },
    key=("download_id",),
    bucket_by="url",
)
UNWRITTEN_NUMBERS = Table(
    "unwritten_numbers", _strings("reg_number"), key=("reg_number",)
)

# Bookmarks tracking which catalogue parts have been indexed, backfilled with earlier polls, and
# copied from the input.

INDEXED_PARTS, FOLLOWED_PARTS, COPIED_PARTS = (
    Table(f"{name}_parts", _strings("part"), key=("part",))
    for name in ("indexed", "followed", "copied")
)


def url_index_tables(table: Table) -> tuple[Table, Table]:
    """Return the index table mapping URLs to `bucket_by` values, and its bookmark table."""
    name = f"{table.name}_by_url"
    types = _strings("url", table.bucket_by)
    index_table = Table(name, types, key=tuple(types), bucket_by="url")
    return index_table, replace(INDEXED_PARTS, name=f"{name}_parts")
