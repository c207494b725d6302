"""Search tenders by keywords and attributes, for one request or a table of them in one scan.

The `passes_` and `matches_` predicates expect rows with both prepared search and tender columns.
These rows come from a join for a table of searches, and from literals for a single request.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product, starmap

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    datediff,
    exists,
    explode,
    flatten,
    floor,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from tenderlake.functions.aggregates import sum_money
from tenderlake.functions.classifier import is_it
from tenderlake.functions.dates import to_utc_date, to_timestamp_column, utc_date
from tenderlake.functions.fields import fold_stage_alias
from tenderlake.functions.text import (
    has_phrase,
    has_stems,
    to_searchable_text,
    stems,
    strip,
)
from tenderlake.operators import ranges
from tenderlake.operators.skew import broadcast_or_salted_join
from tenderlake.sources.dimensions import Dimensions
from tenderlake.sources.folders import materialize
from tenderlake.sources.schemas import LAWS, SEARCHES, STAGES
from tenderlake.vocabulary import METHOD_FAMILIES, STANDING_PHRASES

# Length of the word prefix used as the join key between searches and tenders.
_PREFIX_KEY_LENGTH = 3

# Above this many searches without keywords, their join keys also include date and price ranges.
RANGE_JOIN_SEARCH_THRESHOLD = 200

# Prices are mapped to 256 log-scale positions, four per doubling.
_PRICE_BITS, _PRICE_STEPS = 8, 4
_FIRST_BUCKET_DAYS = 16


@dataclass(frozen=True)
class SearchRequest:
    """Criteria for a single search. Omitted fields apply no filter; bounds are inclusive.

    Both dates are lower bounds. If neither is set, the search covers tenders that were placed
    in the last twelve months and are still open for bids.
    """

    search_text: str | None = None
    law_names: Sequence[str] = ()
    stage_names: Sequence[str] = ()
    method_families: Sequence[str] = ()
    min_price: Decimal | None = None
    max_price: Decimal | None = None
    placed_from: date | None = None
    closes_from: date | None = None
    it_only: bool = False

    def to_frame(self, spark: SparkSession, search_id: int = 0) -> DataFrame:
        """Return the request as a single-row DataFrame with the saved searches schema."""
        values = [
            lit(list(value) if isinstance(value, tuple) else value).alias(name)
            for name, value in {"search_id": search_id, **asdict(self)}.items()
        ]
        return SEARCHES.conform(spark.range(1, numPartitions=1).select(values))


def _distinct_labels(col_name: str) -> Column:
    """Return the distinct non-empty labels in an array. An empty result means no filter."""
    labels = array_distinct(F.filter(col_name, lambda label: label != ""))
    return coalesce(labels, array().cast("array<string>"))


def _string_array(values: Sequence[str]) -> Column:
    return lit(list(values)).cast("array<string>")


def with_text_terms(searches: DataFrame) -> DataFrame:
    """Add the text filter's inputs: `stems`, and `number_text` for matching by tender number."""
    return searches.withColumns(
        {"stems": stems("search_text"), "number_text": strip("search_text")}
    )


def with_method_terms(searches: DataFrame) -> DataFrame:
    """Add `families` (empty if a search lists all three) and default a null `it_only` to false."""
    requested = _distinct_labels("method_families")
    includes_all = size(array_except(_string_array(METHOD_FAMILIES), requested)) == 0
    families = when(includes_all, _string_array(())).otherwise(requested)
    return searches.withColumn("families", families).fillna(False, "it_only")


def prepare_searches(searches: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Normalize searches for the filters below, adding `is_valid` and any unknown labels."""
    labels = {
        "laws": _distinct_labels("law_names"),
        "stages": array_distinct(
            transform(_distinct_labels("stage_names"), fold_stage_alias)
        ),
    }
    unknown_labels = {
        "unknown_laws": array_except("laws", dimensions.labels(LAWS)),
        "unknown_stages": array_except("stages", dimensions.labels(STAGES)),
    }
    return (
        with_method_terms(with_text_terms(searches))
        .withColumns(labels)
        .withColumns(unknown_labels)
        .withColumn("is_valid", size("unknown_laws") + size("unknown_stages") == 0)
        .drop("search_text", "law_names", "stage_names", "method_families")
    )


def find_unknown_labels(prepared: DataFrame) -> DataFrame:
    """Return one row per invalid search and law or stage label missing from the dimensions."""
    labels_by_kind = create_map(
        lit("law"), "unknown_laws", lit("stage"), "unknown_stages"
    )
    exploded = prepared.select(
        "search_id", explode(labels_by_kind).alias("label_kind", "labels")
    )
    return exploded.select(
        "search_id", "label_kind", explode("labels").alias("unknown_label")
    )


def with_labels(tenders: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the `law` and `stage` labels used by the attribute filters."""
    return tenders.withColumns(
        {
            "law": dimensions.law(col("law_id")),
            "stage": dimensions.stage(col("stage_id")),
        }
    )


def with_method_and_category(tenders: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add labels, `own_families` and `is_it`. A non-null `method_code` overrides `method_id`."""
    code = col("method_code")
    by_code = dimensions.code_families(col("law"), code)
    by_id = array(dimensions.method_family(col("method_id")))
    families = when(code.isNotNull(), by_code).otherwise(by_id)
    labelled = with_labels(tenders, dimensions)
    return labelled.withColumns(
        {"own_families": families, "is_it": is_it("okpd2_codes")}
    )


def _is_allowed(value_col: str, allowed_col: str) -> Column:
    return (size(allowed_col) == 0) | array_contains(allowed_col, col(value_col))


def _at_least(value_col: str, bound: Column) -> Column:
    return bound.isNull() | (col(value_col) >= bound)


def passes_price() -> Column:
    """Check that the price is within the search's bounds. A null fails any bound that is set."""
    within_max = col("max_price").isNull() | (col("price") <= col("max_price"))
    return _at_least("price", col("min_price")) & within_max


def in_default_window(as_of: datetime | Column) -> Column:
    """Check that a tender was placed at most 12 months before `as_of` and closes then or later."""
    today = utc_date(to_timestamp_column(as_of))
    return (col("placement_date") >= add_months(today, -12)) & (
        col("end_date") >= today
    )


def passes_dates(as_of: datetime | Column) -> Column:
    """Check both dates against the search's lower bounds, or the default window if it has none."""
    placed_from = col("placed_from")
    closes_from = col("closes_from")
    within_bounds = _at_least("placement_date", placed_from) & _at_least(
        "end_date", closes_from
    )
    has_no_bounds = placed_from.isNull() & closes_from.isNull()
    return when(has_no_bounds, in_default_window(as_of)).otherwise(within_bounds)


def has_indexable_stem() -> Column:
    """Check whether a search has a stem long enough to produce a prefix join key."""
    return exists("stems", lambda stem: length(stem) >= _PREFIX_KEY_LENGTH).eqNullSafe(
        True
    )


def get_earliest_years(prepared: DataFrame, as_of: datetime) -> Row:
    """Return the earliest placement years that the searches can match.

    `worded` covers searches with an indexable stem, and `wordless` covers the rest. A year is 0
    if hits may be of any age or undated, and null if there is no such search.
    """
    default_year = when(col("closes_from").isNull(), to_utc_date(as_of).year - 1)
    start_year = coalesce(F.year("placed_from"), default_year)
    year = least(greatest(start_year, lit(0)), lit(date.max.year))
    return prepared.agg(
        F.min(when(has_indexable_stem(), year)).alias("worded"),
        F.min(when(~has_indexable_stem(), year)).alias("wordless"),
    ).first()


def get_search_bounds(prepared: DataFrame, as_of: datetime | Column) -> Row:
    """Return the loosest and latest date bounds, and how many searches lack an indexable stem."""
    today = lit(to_utc_date(as_of) if isinstance(as_of, datetime) else None).cast(
        "date"
    )
    closes_from = coalesce("closes_from", when(col("placed_from").isNull(), today))
    return prepared.agg(
        F.min(closes_from).alias("closes_from"),
        F.min(when(closes_from.isNull(), col("placed_from"))).alias("placed_from"),
        least(F.max(greatest("placed_from", "closes_from")), today).alias(
            "latest_bound"
        ),
        count_if(~has_indexable_stem()).alias("wordless"),
    ).first()


def within_date_bounds(bounds: Row) -> Column:
    """Build a date filter from `get_search_bounds`, using literals to allow predicate pushdown."""
    closes_in_range = col("end_date") >= bounds.closes_from
    return closes_in_range | (col("placement_date") >= bounds.placed_from)


def passes_method(tender_families: Column) -> Column:
    """Check that the search lists one of the tender's method families, or has no method filter."""
    return (size("families") == 0) | arrays_overlap("families", tender_families)


def passes_category(is_it_tender: Column) -> Column:
    """Check that the tender is in the IT category if the search sets `it_only`."""
    return ~col("it_only") | is_it_tender


def _with_attributes(
    tenders: DataFrame, dimensions: Dimensions, as_of: datetime | Column
) -> tuple[DataFrame, Column]:
    """Return the tenders with attribute columns added, and the combined attribute predicate.

    Cards parsed from pages have no code columns, so they are not filtered by method or category.
    """
    label_filter = _is_allowed("law", "laws") & _is_allowed("stage", "stages")
    predicate = passes_dates(as_of) & passes_price() & label_filter
    if "okpd2_codes" not in tenders.columns:
        return with_labels(tenders, dimensions), predicate
    code_filter = passes_category(col("is_it")) & passes_method(col("own_families"))
    return with_method_and_category(tenders, dimensions), predicate & code_filter


def matches_number() -> Column:
    """Check whether the search text equals the tender's registration number."""
    return col("number_text").eqNullSafe(col("reg_number"))


def matches_name() -> Column:
    """Check whether every search stem is a prefix of some word in the tender's name."""
    return has_stems(col("name_words"), col("stems"))


def matching_phrases(text: Column, phrases: Sequence[str] = STANDING_PHRASES) -> Column:
    """Return the phrases that match a text normalized by `to_searchable_text`."""
    matches = [
        when(has_phrase(text, phrase), phrase) for phrase in dict.fromkeys(phrases)
    ]
    return array_compact(array(*matches))


def _law_stage_key(law: Column | str, stage: Column | str) -> Column:
    """Build a join key from a law and a stage, where '' is a wildcard."""
    return concat(lit("\n"), law, lit("\n"), stage)


def _range_cells(
    latest_bound: date | None, as_of: datetime | Column
) -> tuple[Column, Column]:
    """Return the date/price cells overlapping a search's ranges, and those containing a tender.

    Date ranges are open-ended, so their buckets double in width going back from the latest bound.
    A search uses the later of its two bounds, or the default window, which is a single bucket.
    """

    def date_bucket(day: Column | str) -> Column:
        return ranges.exponential_bucket(
            datediff(lit(latest_bound).cast("date"), day) / _FIRST_BUCKET_DAYS
        )

    def price_position(price_col: str) -> Column:
        steps = floor(_PRICE_STEPS * log2(greatest(price_col, lit(1))))
        return when(col(price_col).isNotNull(), steps)

    bound = greatest("placed_from", "closes_from")
    axis = when(bound == col("placed_from"), "placed").otherwise("closes")
    buckets = transform(sequence(lit(0), date_bucket(bound)), lambda i: concat(axis, i))
    search_dates = when(bound.isNull(), array(lit("default"))).otherwise(buckets)
    tender_dates = array(
        concat(lit("placed"), date_bucket("placement_date")),
        concat(lit("closes"), date_bucket("end_date")),
        when(in_default_window(as_of), "default"),
    )
    lower = zeroifnull(price_position("min_price"))
    upper = coalesce(price_position("max_price"), lit(2**_PRICE_BITS - 1))
    search_cells = ranges.combine_cells(
        search_dates, ranges.dyadic_cover(lower, upper, _PRICE_BITS)
    )
    tender_prices = ranges.dyadic_cells(price_position("price"), _PRICE_BITS)
    return search_cells, ranges.combine_cells(
        array_compact(tender_dates), tender_prices
    )


def match_text(
    tenders: DataFrame,
    prepared: DataFrame,
    row_id: str,
    condition: Column | None = None,
    fallback_keys: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Return one row per search and tender whose name or number matches the search text.

    Candidates come from an equi-join. A search is keyed by the prefix of its longest stem and by
    its text as a tender number; a tender is keyed by each word's prefix and by its number.
    Searches with no indexable stem join on `fallback_keys`, a pair of key arrays for the search
    side and the tender side. The optional `condition` is evaluated on each pair before the more
    expensive text match.
    """
    search_fallback, tender_fallback = fallback_keys or (array(lit("")),) * 2

    def number_key(col_name: str) -> Column:
        return concat(lit("#"), col(col_name))

    by_length = transform(
        "stems", lambda stem: struct(length(stem), stem.alias("stem"))
    )
    longest_stem = coalesce(array_max(by_length).stem, lit(""))
    stem_key = regexp_extract(longest_stem, rf"^\S{{{_PREFIX_KEY_LENGTH}}}", 0)
    name_keys = when(stem_key == "", search_fallback).otherwise(array(stem_key))
    keyed_searches = prepared.withColumn(
        "anchor", explode(array_append(name_keys, number_key("number_text")))
    )

    prefixes = regexp_extract_all(
        "name_words", lit(rf" (\S{{{_PREFIX_KEY_LENGTH}}})"), 1
    )
    tender_keys = array_union(
        prefixes, array_append(tender_fallback, number_key("reg_number"))
    )
    keyed_tenders = tenders.withColumn("name_words", to_searchable_text("tender_name"))
    keyed_tenders = keyed_tenders.withColumn("anchor", explode(tender_keys))

    # To avoid duplicates, keep a pair joined on the number only if it doesn't also match by name.
    is_match = matches_name() != col("anchor").startswith("#")
    pairs = broadcast_or_salted_join(
        keyed_tenders, keyed_searches, ["anchor"], spread_by=[row_id]
    )
    return pairs.filter(is_match if condition is None else condition & is_match).drop(
        "anchor"
    )


def match_searches(
    tenders: DataFrame,
    prepared: DataFrame,
    dimensions: Dimensions,
    as_of: datetime | Column,
    row_id: str = "tender_id",
) -> DataFrame:
    """Join each valid search to the tenders that pass all its filters.

    Searches without keywords are keyed by law and stage and, if there are many, by date and price
    range too. This yields few false candidates, at the cost of more join keys per tender.
    """
    valid_searches = prepared.filter("is_valid")
    wildcard = lit("")
    bounds = get_search_bounds(valid_searches, as_of)
    if isinstance(as_of, datetime):
        tenders = tenders.filter(within_date_bounds(bounds))

    def labels_or_wildcard(col_name: str) -> Column:
        return when(size(col_name) > 0, col(col_name)).otherwise(array(wildcard))

    def keys_for_law(law: Column) -> Column:
        return transform(
            labels_or_wildcard("stages"), lambda stage: _law_stage_key(law, stage)
        )

    search_keys = array_distinct(
        flatten(transform(labels_or_wildcard("laws"), keys_for_law))
    )
    tender_keys = array(
        *starmap(_law_stage_key, product(("law", wildcard), ("stage", wildcard)))
    )
    if bounds.wordless > RANGE_JOIN_SEARCH_THRESHOLD:
        search_cells, tender_cells = _range_cells(bounds.latest_bound, as_of)
        search_keys = ranges.combine_cells(search_keys, search_cells)
        tender_keys = ranges.combine_cells(tender_keys, tender_cells)
    enriched, predicate = _with_attributes(tenders, dimensions, as_of)
    return match_text(
        enriched, valid_searches, row_id, predicate, (search_keys, tender_keys)
    )


def _price_bucket(col_name: str) -> Column:
    """Return a price's log2 bucket, or null for null. Higher buckets hold only higher prices."""
    return when(col(col_name).isNotNull(), floor(log2(greatest(col_name, lit(1)))))


def total_hits(tenders: DataFrame, searches: DataFrame, as_of: datetime) -> DataFrame:
    """Compute `hit_count` and `total_price` for searches keyed by `law` and `stage`.

    Tenders are pre-aggregated by law, stage, dates and price bucket, and each search sums the
    buckets between its bounds. Individual tenders are joined only for the boundary buckets.
    """
    join_keys = ["law", "stage"]
    bucket = col("band")
    date_cols = ["placement_date", "end_date"]
    lower = _price_bucket("min_price")
    upper = _price_bucket("max_price")
    bucketed = tenders.withColumns({"band": _price_bucket("price"), "tenders": lit(1)})

    totals = materialize(
        bucketed.groupBy(*join_keys, *date_cols, "band").agg(
            count("*").alias("tenders"), F.sum("price").alias("price")
        )
    )
    interior = broadcast_or_salted_join(
        totals, searches, join_keys, spread_by=date_cols
    ).filter((lower.isNull() | (bucket > lower)) & (upper.isNull() | (bucket < upper)))
    bounds = searches.withColumn("band", explode(array_distinct(array(lower, upper))))
    boundary = broadcast_or_salted_join(
        bucketed, bounds, [*join_keys, "band"], spread_by=["tender_id"]
    )
    columns = ["search_id", "tenders", "price", passes_dates(as_of).alias("is_in_time")]
    return (
        interior.select(columns)
        .union(boundary.filter(passes_price()).select(columns))
        .filter("is_in_time")
        .groupBy("search_id")
        .agg(
            F.sum("tenders").alias("hit_count"), sum_money("price").alias("total_price")
        )
    )


class RequestFilter:
    """A filter for a single request, using literal bounds to allow predicate pushdown.

    Raises ValueError if the request names an unknown law or stage.
    """

    def __init__(
        self, spark: SparkSession, request: SearchRequest, dimensions: Dimensions
    ):
        prepared = prepare_searches(request.to_frame(spark), dimensions)
        self.search = prepared.first()
        self._dimensions = dimensions
        if unknown := self.search.unknown_laws + self.search.unknown_stages:
            raise ValueError(f"Unknown law or stage: {unknown}")
        self._constants = {
            field.name: lit(self.search[field.name]).cast(field.dataType)
            for field in prepared.schema
        }

    def placed_since(self, as_of: datetime) -> date | None:
        """Return a lower bound on placement dates, or None if hits may be of any age or undated."""
        if self.search.placed_from or self.search.closes_from:
            return self.search.placed_from
        return to_utc_date(as_of) - timedelta(days=366)

    def mark(self, tenders: DataFrame, as_of: datetime | Column) -> DataFrame:
        """Add `is_found`, which is true for matching tenders and false or null otherwise."""
        enriched, predicate = _with_attributes(tenders, self._dimensions, as_of)
        with_search = enriched.withColumns(
            {**self._constants, "name_words": to_searchable_text("tender_name")}
        )
        is_found = predicate & (matches_number() | matches_name())
        return with_search.select(*tenders.columns, is_found.alias("is_found"))

    def apply(self, tenders: DataFrame, as_of: datetime | Column) -> DataFrame:
        """Return the tenders that match the request."""
        return self.mark(tenders, as_of).filter("is_found").drop("is_found")
