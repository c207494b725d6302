"""Extraction jobs and reports on the page fetch log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    max_by,
    sha2,
    struct,
    when,
)

from tenderlake.functions.dates import utc_date, week_start
from tenderlake.functions.paths import DETAIL_URL_MARKER, documents_url, page_kind
from tenderlake.operators import extraction
from tenderlake.operators.assembly import (
    FETCH_ORDER,
    extract_tender_records,
    supported_detail_url,
)
from tenderlake.operators.extraction import CONTRACT_TERMS, LAYOUT_44, LAYOUT_223
from tenderlake.operators.skew import join_payloads_by_id
from tenderlake.sources.folders import materialize
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import CARD_FIELDS, CURRENT_PAGES, DETAIL_FIELDS, PAGES
from tenderlake.vocabulary import PORTAL_URL

_CARD_COLUMNS = ("fetch_id", "card_pos", *CARD_FIELDS, "detail_url")
_WATCHED_FIELDS = (
    "description",
    "customer",
    "platform",
    "platform_url",
    *CONTRACT_TERMS,
)


def _read_fetch_log(spark: SparkSession, input_dir: str) -> DataFrame:
    return Lake(spark, input_dir).read_parallel(PAGES)


def latest_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the fetch log to the current version of each URL and report its fetch history.

    The current version is the latest successful fetch, even if a later fetch failed. These pages
    are written to current_pages, partitioned by page kind.
    """
    lake = Lake(spark, input_dir, output_dir)
    pages = lake.read(PAGES)
    digest = when(extraction.is_successful_fetch(), sha2("html", 256)).alias(
        "html_sha256"
    )
    is_successful = col("html_sha256").isNotNull()
    versions = pages.groupBy("url", digest).agg(
        count("*").alias("fetches"), F.max(struct(*FETCH_ORDER)).alias("fetch")
    )
    history = versions.groupBy("url").agg(
        F.sum("fetches").alias("fetch_count"),
        F.sum(when(is_successful, col("fetches")).otherwise(0)).alias("good_count"),
        count_if(is_successful).alias("version_count"),
        F.max(when(is_successful, struct("fetch", "html_sha256"))).alias("current"),
    )
    report = materialize(
        history.select(
            "url",
            page_kind(col("url")).alias("page_kind"),
            "fetch_count",
            "good_count",
            "version_count",
            "current.fetch.fetch_id",
            "current.fetch.fetched_at",
            "current.html_sha256",
        )
    )
    successful = pages.filter(extraction.is_successful_fetch())
    current = report.select("fetch_id", "page_kind")
    lake.replace(CURRENT_PAGES, join_payloads_by_id(successful, current, "fetch_id"))
    return report


def extract_result_cards(
    spark: SparkSession, input_dir: str, *, portal_url: str = PORTAL_URL
) -> DataFrame:
    """Parse results pages into one row of raw text fields per tender card."""
    return extraction.parse_result_cards(
        _read_fetch_log(spark, input_dir), portal_url
    ).select(*_CARD_COLUMNS)


def extract_details_44(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract method, description, customer and platform from each 44-FZ detail page fetch."""
    pages = _read_fetch_log(spark, input_dir).filter(extraction.has_layout("44"))
    return extraction.parse_details(pages, LAYOUT_44).select("fetch_id", *LAYOUT_44)


def extract_details_223(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract header, description, customer and platform from each 223-FZ detail page fetch."""
    pages = _read_fetch_log(spark, input_dir).filter(extraction.has_layout("223"))
    return extraction.parse_details_223(pages).select("fetch_id", *LAYOUT_223)


def extract_contract_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the raw deadline, results date and contract security from detail pages."""
    pages = extraction.filter_detail_pages(_read_fetch_log(spark, input_dir))
    return extraction.parse_details(pages, CONTRACT_TERMS).select(
        "fetch_id", *CONTRACT_TERMS
    )


def extract_labelled_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract all label-value pairs from detail pages, so adding a field needs no recrawl."""
    return extraction.parse_labelled_values(
        extraction.filter_detail_pages(_read_fetch_log(spark, input_dir))
    )


def extract_attachment_links(
    spark: SparkSession, input_dir: str, *, portal_url: str = PORTAL_URL
) -> DataFrame:
    """Extract file links from the highest-priority non-empty section of each documents page."""
    link_extractor = extraction.build_link_extractor(portal_url)
    listings = extraction.extract_from_pages(
        _read_fetch_log(spark, input_dir), links=link_extractor
    )
    return extraction.explode_links(listings.select("fetch_id", "links"))


def assemble_page_records(
    spark: SparkSession, input_dir: str, *, portal_url: str = PORTAL_URL
) -> DataFrame:
    """Build raw tender records by joining each result card to its latest detail page version."""
    records = extract_tender_records(_read_fetch_log(spark, input_dir), portal_url)
    return records.select(*_CARD_COLUMNS, "has_detail", *DETAIL_FIELDS)


def pending_page_fetches(
    spark: SparkSession, input_dir: str, *, portal_url: str = PORTAL_URL
) -> DataFrame:
    """List the detail and documents pages of supported tenders with no successful fetch yet."""
    lake = Lake(spark, input_dir)
    urls_by_kind = create_map(
        lit("detail"), "detail_url", lit("documents"), documents_url("detail_url")
    )
    required_pages = (
        extraction.parse_result_cards(lake.read_parallel(PAGES), portal_url)
        .filter(supported_detail_url().contains(DETAIL_URL_MARKER))
        .select("fetched_at", explode(urls_by_kind).alias("page_kind", "url"))
        .groupBy("url", "page_kind")
        .agg(
            count("*").alias("card_count"), F.min("fetched_at").alias("first_needed_at")
        )
    )
    attempts = (
        lake.read(PAGES)
        .groupBy("url")
        .agg(
            count("*").alias("attempts"),
            max_by("http_status", struct(*FETCH_ORDER)).alias("last_status"),
            bool_or(extraction.is_successful_fetch()).alias("fetched"),
        )
    )
    pending = required_pages.join(attempts, "url", "left").filter(
        ~col("fetched").eqNullSafe(True)
    )
    return pending.fillna(0, "attempts").drop("fetched")


def extraction_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the fill rate of each detail field per week and layout.

    A rate below 75% of the rate over all prior weeks is flagged as `dropped`: the portal has
    probably renamed a label.
    """
    is_layout_44 = extraction.has_layout("44")
    is_layout_223 = extraction.has_layout("223")
    layouts = array_compact(array(when(is_layout_44, "44"), when(is_layout_223, "223")))
    details = extraction.parse_details(
        _read_fetch_log(spark, input_dir).filter(is_layout_44 | is_layout_223)
    )
    filled_counts = [count_if(col(name) != "").alias(name) for name in _WATCHED_FIELDS]
    weekly_counts = (
        details.withColumn("layout", explode(layouts))
        .transform(extraction.choose_layout, col("layout") == "223")
        .groupBy(week_start(utc_date("fetched_at")).alias("week_start"), "layout")
        .agg(count("*").alias("page_count"), *filled_counts)
        .unpivot(
            ["week_start", "layout", "page_count"], None, "field_name", "filled_count"
        )
    )
    week_window = Window.partitionBy("layout", "field_name").orderBy("week_start")
    prior_window = week_window.rowsBetween(Window.unboundedPreceding, -1)
    total = col("page_count")
    filled = col("filled_count")
    prior_total = F.sum(total).over(prior_window)
    prior_filled = F.sum(filled).over(prior_window)
    decimal_type = "decimal(18,0)"
    has_dropped = (
        filled.cast(decimal_type) * 4 * prior_total
        < total.cast(decimal_type) * 3 * prior_filled
    )
    return weekly_counts.select(
        "week_start",
        "layout",
        "field_name",
        "page_count",
        "filled_count",
        (filled / total).alias("filled_share"),
        (prior_filled / prior_total).alias("prior_share"),
        has_dropped.eqNullSafe(True).alias("dropped"),
    )
