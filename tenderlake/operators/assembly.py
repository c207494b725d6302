"""Join linked pages by URL: result cards to detail pages, and tenders to their file links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tenderlake.functions.paths import DETAIL_URL_MARKER, documents_url
from tenderlake.operators import extraction
from tenderlake.operators.keys import keep_last
from tenderlake.operators.skew import salted_join
from tenderlake.sources.folders import materialize
from tenderlake.vocabulary import LAW_223, PORTAL_URL, SUPPORTED_LAWS

FETCH_ORDER = ("fetched_at", "fetch_id")
CARD_KEY = ("fetch_id", "card_pos")
CARD_ORDER = (*FETCH_ORDER, "card_pos")


def supported_detail_url() -> Column:
    """Return a card's detail page URL, or null if its law is unsupported."""
    return when(col("law").isin(*SUPPORTED_LAWS), col("detail_url"))


def join_details(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Left-join each card to the latest fetch of its detail page, using the layout for its law."""
    latest_details = keep_last(details, ["url"], FETCH_ORDER).drop(*FETCH_ORDER)
    joined = salted_join(
        cards.withColumn("url", supported_detail_url()),
        latest_details.withColumn("has_detail", lit(True)),
        ["url"],
        "left",
        spread_by=CARD_KEY,
    )
    records = extraction.choose_layout(joined, col("law") == LAW_223)
    return records.withColumn("has_detail", col("has_detail").isNotNull()).drop("url")


def extract_tender_records(pages: DataFrame, portal_url: str = PORTAL_URL) -> DataFrame:
    """Return one raw tender record per result card. Shuffles only extracted fields, never HTML."""
    is_detail = col("url").contains(DETAIL_URL_MARKER)
    field_extractor = extraction.build_field_extractor(applies=is_detail)
    extracted = materialize(
        extraction.extract_from_pages(
            pages, cards=extraction.build_card_extractor(), fields=field_extractor
        )
    )
    cards = extraction.explode_cards(extracted, portal_url)
    details = extraction.flatten_fields(extracted)
    # Parse other page types for details only if a card links to one.
    if not cards.filter(~supported_detail_url().contains(DETAIL_URL_MARKER)).isEmpty():
        details = details.union(extraction.parse_details(pages.filter(~is_detail)))
    return join_details(cards, details)


def extract_tender_links(tenders: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the `links` on each tender's latest documents page, in the link feed's schema."""
    listings = keep_last(listings, ["url"], FETCH_ORDER)
    tender_urls = tenders.select(
        "tender_id", "reg_number", documents_url("detail_url").alias("url")
    )
    tender_listings = salted_join(
        tender_urls, listings, ["url"], spread_by=["reg_number"]
    )
    links = extraction.explode_links(
        tender_listings.select("tender_id", "reg_number", "links")
    )
    return links.withColumn("link_id", col("link_pos").cast("bigint"))
