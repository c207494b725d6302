"""Cleaning pipeline that converts scraped text to typed, validated rows in the catalogue schema.

Every step is a projection, so the pipeline runs in the scan stage and works unchanged on streams.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, struct, when

from tenderlake.functions import fields
from tenderlake.functions.text import clean_text, is_blank
from tenderlake.operators.stages import expired_stage_id
from tenderlake.sources.dimensions import Dimensions
from tenderlake.vocabulary import LAW_223, OTHER_METHOD, SUPPORTED_LAWS

RECORD_ORDER = ("fetched_at", "record_id")

# Execution order of the built-in steps.
CARD_STEP = 100
METHOD_STEP = 200
DETAIL_STEP = 300
STAGE_STEP = 400

# Maps each catalogue text column to its scraped source column.
_TEXT_COLUMN_SOURCES = {
    "tender_name": "description",
    "customer_name": "customer",
    "platform_name": "platform",
    "platform_url": "platform_url",
}
_INTERMEDIATE_COLUMNS = (
    "date_placed",
    "date_end",
    "price_text",
    "card_law",
    "law_and_method",
    "method_name",
    "description",
    "customer",
    "platform",
    "deadline",
    "date_summing_up",
    "contract_enforcement",
)


@dataclass(frozen=True)
class CleaningStep:
    """A transformation and its position in the pipeline; lower `order` values run first."""

    order: int
    transform: Callable[[DataFrame], DataFrame]


def type_card_fields(records: DataFrame) -> DataFrame:
    """Clean reg_number and stage, parse price and dates, and keep the raw price as `price_text`."""
    return records.withColumns(
        {
            "reg_number": fields.clean_number("reg_number"),
            "price_text": col("price"),
            "price": fields.parse_price("price"),
            "placement_date": fields.parse_date("date_placed"),
            "end_date": fields.parse_date("date_end"),
            "stage": fields.canonical_stage("stage"),
        }
    )


def resolve_method(records: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Reconcile the law and method from the card and the detail page, and add `method_id`.

    The detail page's combined header takes precedence. The card's law is kept as `card_law`.
    """
    law = col("law")
    header = col("law_and_method")
    name = col("method_name")
    extended = col("method_extended")
    method_id = col("method_id")
    header_law, header_method = fields.split_law_and_method(header)
    text_columns = ("law", "law_and_method", "method_name", "method_extended")
    reconciled_columns = {
        "card_law": law,
        "law": when(header != "", header_law).otherwise(law),
        "method_name": when(header != "", header_method)
        .when((law == LAW_223) & (extended == OTHER_METHOD), OTHER_METHOD)
        .otherwise(name),
    }
    prefer_name = (extended == "") | (method_id.isNotNull() & (name != ""))
    filled_columns = {
        "method_extended": when(prefer_name, name).otherwise(extended),
        "method_name": coalesce(
            when(name == "", dimensions.method_alias(method_id)), name
        ),
    }
    return (
        records.withColumns({column: clean_text(column) for column in text_columns})
        .withColumns(reconciled_columns)
        .withColumn("method_text", lower(when(name != "", name).otherwise(extended)))
        .withColumn("method_id", dimensions.method_id(col("method_text")))
        .withColumns(filled_columns)
        .drop("method_text")
    )


def parse_detail_fields(records: DataFrame, legacy: bool = False) -> DataFrame:
    """Clean text columns and add `deadline_days` and `security_pct`. Requires the parsed price."""
    parse_deadline = fields.legacy_deadline_days if legacy else fields.deadline_days
    parse_security = fields.legacy_security_pct if legacy else fields.security_pct
    return records.withColumns(
        {
            **{
                target: clean_text(source)
                for target, source in _TEXT_COLUMN_SOURCES.items()
            },
            "deadline_days": parse_deadline(col("deadline"), col("date_summing_up")),
            "security_pct": parse_security(col("contract_enforcement"), col("price")),
        }
    )


def resolve_law_and_stage(
    records: DataFrame,
    dimensions: Dimensions,
    as_of: datetime | Column,
    legacy: bool = False,
) -> DataFrame:
    """Add `law_id` and `stage_id`, cancelling tenders that have been open for too long."""
    id_columns = {
        "law_id": dimensions.law_id(col("law")),
        "stage_id": dimensions.stage_id(col("stage")),
    }
    effective_stage_id = expired_stage_id(dimensions, as_of, legacy=legacy)
    return records.withColumns(id_columns).withColumn("stage_id", effective_stage_id)


def with_reject_reason(records: DataFrame) -> DataFrame:
    """Add `reject_reason` with the first failed validation check, or null for valid records.

    Must run after `type_card_fields` and `resolve_method`. A missing date or price is allowed,
    but one that is present and cannot be parsed causes a rejection.
    """

    def is_unparseable(raw_column: str, parsed_column: str) -> Column:
        return col(parsed_column).isNull() & ~is_blank(raw_column)

    has_detail = col("has_detail") if "has_detail" in records.columns else lit(True)
    has_bad_date = is_unparseable("date_placed", "placement_date") | is_unparseable(
        "date_end", "end_date"
    )
    reason = (
        when(~col("card_law").isin(*SUPPORTED_LAWS), "unsupported_law")
        .when(~fields.has_number(col("reg_number")), "no_number")
        .when(~has_detail, "no_detail")
        .when(has_bad_date, "bad_date")
        .when(is_unparseable("price_text", "price"), "bad_price")
        .when(col("method_id").isNull(), "no_method")
        .when(col("stage").isNull(), "no_stage")
    )
    return records.withColumn("reject_reason", reason)


def validate_records(records: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Run only the steps needed for `reject_reason`, keeping the original record in `raw`."""
    typed = type_card_fields(records.withColumn("raw", struct("*")))
    return with_reject_reason(resolve_method(typed, dimensions))


def clean_records(
    records: DataFrame,
    dimensions: Dimensions,
    as_of: datetime | Column,
    extra_steps: Iterable[CleaningStep] = (),
    legacy: bool = False,
) -> DataFrame:
    """Run all steps. Rejected rows are kept, with a `reject_reason` and the original in `raw`.

    Extra and built-in steps are sorted together by `order`: a step before CARD_STEP receives
    raw text, and one after STAGE_STEP receives cleaned rows. Validation always runs last.
    `legacy` applies the deadline, security and expiry rules used to load older catalogue rows.
    """
    steps = [
        CleaningStep(CARD_STEP, type_card_fields),
        CleaningStep(METHOD_STEP, lambda df: resolve_method(df, dimensions)),
        CleaningStep(DETAIL_STEP, lambda df: parse_detail_fields(df, legacy)),
        CleaningStep(
            STAGE_STEP, lambda df: resolve_law_and_stage(df, dimensions, as_of, legacy)
        ),
        *extra_steps,
    ]
    cleaned = records.withColumn("raw", struct("*"))
    for step in sorted(steps, key=lambda step: step.order):
        cleaned = cleaned.transform(step.transform)
    validated = with_reject_reason(cleaned).drop(*_INTERMEDIATE_COLUMNS)
    return validated.withColumn(
        "raw", when(col("reject_reason").isNotNull(), col("raw"))
    )


def split_rejected_records(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into accepted rows and raw rejected records with their `reject_reason`.

    Materialize the cleaned rows first, or the pipeline runs once for each output.
    """
    is_rejected = col("reject_reason").isNotNull()
    accepted = cleaned.filter(~is_rejected).drop("raw", "reject_reason")
    return accepted, cleaned.filter(is_rejected).select("raw.*", "reject_reason")
