"""Tender search jobs and reports on the effectiveness of the standing search phrases."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_union,
    asc,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    inline,
    length,
    lit,
    pmod,
    row_number,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tenderlake.concurrency import run_concurrently
from tenderlake.functions.classifier import is_coded, is_it
from tenderlake.functions.dates import month_label
from tenderlake.functions.text import distinct_words, or_unknown, to_searchable_text
from tenderlake.operators import attachments, office, search
from tenderlake.operators.attachments import LINK_KEY
from tenderlake.operators.morphology import match_word_forms
from tenderlake.operators.search import SearchRequest
from tenderlake.operators.skew import broadcast_or_salted_join, fits_broadcast
from tenderlake.sources import name_index
from tenderlake.sources.folders import materialize
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import (
    DOWNLOADS,
    INVALID_SEARCHES,
    LAWS,
    LINKS,
    SEARCHES,
    STAGES,
    TENDERS,
    WORD_FORMS,
    Table,
)
from tenderlake.vocabulary import DEFAULT_AS_OF, STANDING_PHRASES

log = logging.getLogger(__name__)

# Number of salt buckets used to pre-rank each search's hits.
_RANKING_BUCKETS = 256

# Minimum thresholds for suggesting a word as a keyword.
_SUGGESTION_MIN_LENGTH = 4
_SUGGESTION_MIN_IT_COUNT = 5
_SUGGESTION_MIN_IT_SHARE = 0.8


def _load_saved_searches(lake: Lake) -> DataFrame:
    return search.prepare_searches(lake.read(SEARCHES), lake.dimensions)


def _report_invalid_searches(lake: Lake, prepared: DataFrame) -> None:
    if example := lake.replace(
        INVALID_SEARCHES, search.find_unknown_labels(prepared)
    ).first():
        log.warning(
            "Search %s names the unknown %s %r; see invalid_searches for all.", *example
        )


def validate_searches(lake: Lake, searches: DataFrame | None = None) -> DataFrame:
    """Prepare `searches` (default: the saved ones) and write invalid ones to invalid_searches."""
    searches = lake.read(SEARCHES) if searches is None else SEARCHES.conform(searches)
    prepared = search.prepare_searches(searches, lake.dimensions)
    _report_invalid_searches(lake, prepared)
    return prepared


def _start_of_year(year: int | None) -> date | None:
    return date(year, 1, 1) if year else None


def _read_search_candidates(
    lake: Lake, searches: DataFrame, as_of: datetime
) -> DataFrame:
    """Read all tenders that could match the given valid searches, without duplicates.

    Years covered by searches without keywords need a full scan. For earlier years and undated
    tenders, only name index candidates are read, unless there are so many that a scan is cheaper.
    """
    if not lake.bucket_count(TENDERS):
        return lake.read_parallel(TENDERS)
    min_index_year, min_scan_year = search.get_earliest_years(searches, as_of)
    if min_index_year is None or (
        min_scan_year is not None and min_scan_year <= min_index_year
    ):
        return lake.read_parallel(TENDERS, _start_of_year(min_scan_year))
    numbers = name_index.find_candidates_for_searches(
        lake, searches.filter(search.has_indexable_stem())
    )
    if numbers is None or not fits_broadcast(numbers):
        return lake.read_parallel(TENDERS, _start_of_year(min_index_year))
    candidates = lake.read(TENDERS, numbers, _start_of_year(min_index_year))
    candidates = candidates.join(broadcast(numbers), "reg_number", "left_semi")
    if min_scan_year is None:
        return candidates
    is_scanned = col("placement_date") >= _start_of_year(min_scan_year)
    scanned = lake.read_parallel(TENDERS, _start_of_year(min_scan_year)).filter(
        is_scanned
    )
    return scanned.unionByName(candidates.filter(~is_scanned.eqNullSafe(True)))


def _find_hits(
    lake: Lake, as_of: datetime, prepared: DataFrame | None = None
) -> DataFrame:
    prepared = _load_saved_searches(lake) if prepared is None else prepared
    tenders = _read_search_candidates(lake, prepared.filter("is_valid"), as_of)
    return search.match_searches(tenders, prepared, lake.dimensions, as_of)


def _most_recent_first() -> list[Column]:
    return [desc_nulls_last("updated_at"), asc("reg_number"), asc("tender_id")]


def _read_request_candidates(
    lake: Lake, request_filter: search.RequestFilter, as_of: datetime
) -> DataFrame:
    """Read tenders from the years a request covers, pruned by the name index if available."""
    since = request_filter.placed_since(as_of)
    numbers = name_index.find_candidates(
        lake, request_filter.search.stems, request_filter.search.number_text
    )
    if numbers is None:
        return lake.read(TENDERS, since=since)
    numbers = materialize(numbers.withColumn("is_candidate", lit(True)))
    tenders = lake.read(TENDERS, numbers, since)
    candidates = broadcast_or_salted_join(
        tenders, numbers, ["reg_number"], spread_by=["tender_id"]
    )
    # Make tender_name depend on the join so predicate pushdown cannot tokenize non-candidate rows.
    return candidates.withColumn(
        "tender_name", when(col("is_candidate"), col("tender_name"))
    )


def search_tenders(
    spark: SparkSession,
    input_dir: str,
    *,
    request: SearchRequest | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run one search, most recently updated first. Defaults to all tenders still accepting bids.

    If the catalogue was written by the load jobs, only the relevant years are read. With a name
    index, a keyword search reads only the matching postings and the buckets they point to.
    """
    lake = Lake(spark, input_dir)
    request_filter = search.RequestFilter(
        spark, request or SearchRequest(), lake.dimensions
    )
    hits = request_filter.apply(
        _read_request_candidates(lake, request_filter, as_of), as_of
    )
    return (
        search.with_labels(hits, lake.dimensions)
        .select(
            "tender_id",
            "reg_number",
            "tender_name",
            "customer_name",
            "price",
            "placement_date",
            "end_date",
            "law",
            "stage",
            "updated_at",
        )
        .orderBy(_most_recent_first())
    )


def invalid_searches(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the saved searches that cannot match because they reference an unknown law or stage."""
    return search.find_unknown_labels(_load_saved_searches(Lake(spark, input_dir)))


def search_by_keywords(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match saved searches on text only, by stems in the tender name or by registration number."""
    lake = Lake(spark, input_dir)
    keyword_searches = search.with_text_terms(lake.read(SEARCHES)).filter(
        size("stems") > 0
    )
    hits = search.match_text(lake.read_parallel(TENDERS), keyword_searches, "tender_id")
    return hits.select(
        "search_id", "tender_id", search.matches_number().alias("by_number")
    )


def search_with_morphology(
    spark: SparkSession, input_dir: str, *, decline_unlisted: bool = False
) -> DataFrame:
    """Match saved search words against tender names in any inflection, including irregular ones.

    Two words listed in word_forms match if they share a lemma; other words match if their stems
    are equal. With `decline_unlisted`, search words missing from that table are inflected by rule
    instead. Search text equal to a registration number also matches. Returns each hit with
    `by_number` and the sorted `matched_words` from the tender name.
    """
    lake = Lake(spark, input_dir)
    tenders = lake.read_parallel(TENDERS)
    word_forms = lake.read_or_empty(WORD_FORMS)
    return match_word_forms(tenders, lake.read(SEARCHES), word_forms, decline_unlisted)


def search_by_attributes(
    spark: SparkSession, input_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Validate each saved search and count hits for its law, stage, price and date filters."""
    lake = Lake(spark, input_dir)
    dimensions = lake.dimensions
    prepared = _load_saved_searches(lake)

    def explode_allowed_labels(column: str, dimension: Table) -> Column:
        all_labels = array_union(dimensions.labels(dimension), array(lit("")))
        return explode(when(size(column) > 0, col(column)).otherwise(all_labels))

    # Explode each search into one row per allowed law and stage, using '' for "unknown".
    exploded = prepared.filter("is_valid").withColumn(
        "law", explode_allowed_labels("laws", LAWS)
    )
    exploded = exploded.select(
        "search_id",
        "min_price",
        "max_price",
        "placed_from",
        "closes_from",
        "law",
        explode_allowed_labels("stages", STAGES).alias("stage"),
    )
    bounds = search.get_search_bounds(prepared.filter("is_valid"), as_of)
    tenders = lake.read_parallel(TENDERS).filter(search.within_date_bounds(bounds))
    tenders = search.with_labels(tenders, dimensions).fillna("", ["law", "stage"])
    totals = search.total_hits(tenders, exploded, as_of)
    return (
        prepared.select("search_id", "is_valid")
        .join(totals, "search_id", "left")
        .fillna(0)
    )


def search_by_method_and_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the tenders matching each saved search's method filter, its IT filter, and both."""
    lake = Lake(spark, input_dir)
    # The filters depend only on a tender's method families and IT flag. These combinations have low
    # cardinality, so their counts fit in a single scalar subquery shared by all searches.
    group_counts = (
        search.with_method_and_category(lake.read(TENDERS), lake.dimensions)
        .groupBy("own_families", "is_it")
        .agg(count("*").alias("tenders"))
        .agg(collect_list(struct("own_families", "is_it", "tenders")))
    )

    def matches_method(group: Column) -> Column:
        return search.passes_method(group.own_families)

    def matches_category(group: Column) -> Column:
        return search.passes_category(group.is_it)

    def sum_counts(groups: Column) -> Column:
        return aggregate(
            groups, lit(0).cast("bigint"), lambda acc, group: acc + group.tenders
        )

    searches = search.with_method_terms(lake.read(SEARCHES)).withColumn(
        "kinds", group_counts.scalar()
    )
    return searches.select(
        "search_id",
        sum_counts(F.filter("kinds", matches_method)).alias("method_hits"),
        sum_counts(F.filter("kinds", matches_category)).alias("category_hits"),
        sum_counts(F.filter(F.filter("kinds", matches_method), matches_category)).alias(
            "both_hits"
        ),
    )


def match_saved_searches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run all saved searches, with all their filters, in one pass over the catalogue.

    If the catalogue was written by the load jobs, only years covered by a search are read. Years
    covered only by keyword searches are read through the name index, if one exists.

    Searches that reference an unknown law or stage have no hits and go to invalid_searches.
    """
    lake = Lake(spark, input_dir, output_dir)
    prepared = _load_saved_searches(lake)
    hits, _ = run_concurrently(
        spark,
        lambda: _find_hits(lake, as_of, prepared),
        lambda: _report_invalid_searches(lake, prepared),
    )
    return hits.select("search_id", "tender_id", "reg_number", "price", "end_date")


def search_first_page(
    spark: SparkSession,
    input_dir: str,
    *,
    page_size: int = 50,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the most recently updated hits and the total hit count for each saved search.

    A broad search may match most of the catalogue. To avoid skew, hits are first counted and ranked
    in salt buckets, and only the top rows of each bucket enter the final ranking.
    """
    bucket_window = Window.partitionBy("search_id", "lane")
    search_window = Window.partitionBy("search_id")
    order = _most_recent_first()
    bucket_columns = {
        "lane_hits": count("*").over(bucket_window),
        "hit_rank": row_number().over(bucket_window.orderBy(order)),
    }
    search_columns = {
        "total_hits": F.sum(when(col("hit_rank") == 1, col("lane_hits"))).over(
            search_window
        ),
        "hit_rank": row_number().over(search_window.orderBy(order)),
    }
    return (
        _find_hits(Lake(spark, input_dir), as_of)
        .withColumn("lane", pmod(xxhash64("tender_id"), lit(_RANKING_BUCKETS)))
        .withColumns(bucket_columns)
        .filter(col("hit_rank") <= page_size)
        .withColumns(search_columns)
        .filter(col("hit_rank") <= page_size)
        .select(
            "search_id",
            "hit_rank",
            "tender_id",
            "reg_number",
            "updated_at",
            "total_hits",
        )
    )


def search_facets(
    spark: SparkSession, input_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate each saved search's hits by law, stage, method family and placement month."""
    lake = Lake(spark, input_dir)
    facets = {
        "law": col("law"),
        "stage": col("stage"),
        "method_family": lake.dimensions.method_family(col("method_id")),
        "month": month_label("placement_date"),
    }
    return (
        _find_hits(lake, as_of)
        .withColumns({name: or_unknown(value) for name, value in facets.items()})
        .unpivot(["search_id", "price"], list(facets), "facet", "facet_value")
        .groupBy("search_id", "facet", "facet_value")
        .agg(
            count("*").alias("hit_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def _classify_by_phrases(tenders: DataFrame, phrases: Sequence[str]) -> DataFrame:
    return tenders.withColumn("name_words", to_searchable_text("tender_name")).select(
        "tender_name",
        is_coded("okpd2_codes").alias("is_coded"),
        is_it("okpd2_codes").alias("is_it"),
        search.matching_phrases(col("name_words"), phrases).alias("phrases"),
    )


def standing_search_coverage(
    spark: SparkSession, input_dir: str, *, phrases: Sequence[str] = STANDING_PHRASES
) -> DataFrame:
    """Compute precision and recall on IT tenders for each standing phrase and for 'any' phrase."""
    group_counts = (
        _classify_by_phrases(Lake(spark, input_dir).read_parallel(TENDERS), phrases)
        .groupBy("phrases", "is_coded", "is_it")
        .agg(count("*").alias("tenders"))
    )

    def count_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("tenders"))))

    def summarize(phrase: str, is_hit: Column) -> Column:
        coded_hits = count_where(is_hit & col("is_coded"))
        it_hits = count_where(is_hit & col("is_it"))
        return struct(
            lit(phrase).alias("phrase"),
            count_where(is_hit).alias("hit_count"),
            coded_hits.alias("coded_hits"),
            it_hits.alias("it_hits"),
            count_where(is_hit & (size("phrases") == 1)).alias("sole_hits"),
            try_divide(it_hits, coded_hits).alias("it_precision"),
            try_divide(it_hits, count_where(col("is_it"))).alias("it_recall"),
        )

    summaries = [
        summarize(phrase, array_contains("phrases", phrase)) for phrase in phrases
    ]
    summaries.append(summarize("any", size("phrases") > 0))
    return group_counts.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def suggest_search_keywords(
    spark: SparkSession,
    input_dir: str,
    *,
    phrases: Sequence[str] = STANDING_PHRASES,
    top: int = 100,
) -> DataFrame:
    """Suggest the keywords that best identify IT tenders not matched by any of the phrases."""
    classified = _classify_by_phrases(
        Lake(spark, input_dir).read_parallel(TENDERS), phrases
    )
    is_unmatched = col("is_coded") & (size("phrases") == 0)
    rank_order = [desc("it_count"), asc("tender_count"), asc("word")]
    return (
        classified.select(
            "is_it",
            explode(when(is_unmatched, distinct_words("tender_name"))).alias("word"),
        )
        .filter(length("word") >= _SUGGESTION_MIN_LENGTH)
        .groupBy("word")
        .agg(count("*").alias("tender_count"), count_if("is_it").alias("it_count"))
        .withColumn("it_share", col("it_count") / col("tender_count"))
        .filter(col("it_count") >= _SUGGESTION_MIN_IT_COUNT)
        .filter(col("it_share") >= _SUGGESTION_MIN_IT_SHARE)
        .orderBy(rank_order)
        .limit(top)
        .select(row_number().over(Window.orderBy(rank_order)).alias("word_rank"), "*")
    )


def search_attachment_text(
    spark: SparkSession, input_dir: str, *, phrases: Sequence[str] = STANDING_PHRASES
) -> DataFrame:
    """Find the standing phrases in the paragraphs of attached docx and txt files."""
    lake = Lake(spark, input_dir)
    file_key = ["url", "file_extension"]
    links = attachments.deduplicate_links(lake.read(LINKS)).select(*LINK_KEY, *file_key)
    links = materialize(links.filter(col("file_extension").isin(*office.TEXT_READERS)))
    payloads = attachments.linked_payloads(
        links, lake.read(DOWNLOADS), "file_extension"
    )
    phrase_matches = (
        office.extract_paragraphs(payloads)
        .withColumn("paragraph", to_searchable_text("paragraph"))
        .withColumn(
            "phrase", explode(search.matching_phrases(col("paragraph"), phrases))
        )
        .groupBy(*file_key, "phrase")
        .agg(
            count("*").alias("hit_count"),
            F.min("paragraph_no").alias("first_paragraph"),
        )
    )
    hits = attachments.join_to_links(links, phrase_matches, file_key)
    return hits.select(*LINK_KEY, "phrase", "hit_count", "first_paragraph")
