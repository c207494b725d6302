"""An inverted index from tender name words to registration numbers, partitioned by word prefix.

The index only generates candidates, each of which is still checked against its catalogue row. Stale
postings for an amended name can therefore remain until the next snapshot, and rows not yet indexed
are always included as candidates. An indexed search thus returns the same results as a full scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    length,
    lit,
    startswith,
    substring,
    zeroifnull,
)

from tenderlake.functions.text import distinct_words
from tenderlake.operators.keys import keep_first
from tenderlake.operators.skew import broadcast_if_small, broadcast_or_salted_join
from tenderlake.sources.bookmarks import Bookmark
from tenderlake.sources.folders import materialize
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import INDEXED_PARTS, NAME_INDEX, TENDERS

# Stemming never truncates below this length, so all words matching a stem share the same prefix.
_PREFIX_LENGTH = 3


def _build_postings(tenders: DataFrame) -> DataFrame:
    words = tenders.select(
        "reg_number", explode(distinct_words("tender_name")).alias("word")
    )
    indexable_words = words.filter(length("word") >= _PREFIX_LENGTH)
    return indexable_words.withColumn("start", substring("word", 1, _PREFIX_LENGTH))


def build(lake: Lake) -> None:
    """Index new tender names incrementally, or rebuild the whole index after a new snapshot."""
    bookmark = Bookmark(lake, INDEXED_PARTS)
    if bookmark.is_at_start:
        lake.replace(
            NAME_INDEX,
            _build_postings(bookmark.rows()),
            lake.bucket_count(TENDERS) or 1,
        )
    elif bookmark.unread:
        lake.insert(
            NAME_INDEX, _build_postings(bookmark.rows()).sortWithinPartitions("word")
        )
    bookmark.advance()


def refresh_if_needed(lake: Lake) -> None:
    """Run `build` if the index already exists or the catalogue has more than one bucket."""
    if lake.bucket_count(TENDERS) > 1 or lake.exists(NAME_INDEX):
        build(lake)


def _matches_prefix(stem: str) -> Column:
    return (col("start") == stem[:_PREFIX_LENGTH]) & col("word").startswith(stem)


def _get_unindexed_numbers(lake: Lake) -> DataFrame | None:
    """Return the registration numbers not yet indexed, or None if this snapshot has no index."""
    if not lake.exists(NAME_INDEX):
        return None
    bookmark = Bookmark(lake, INDEXED_PARTS)
    return None if bookmark.is_at_start else bookmark.rows().select("reg_number")


def find_candidates(
    lake: Lake, stems: Sequence[str], number_text: str
) -> DataFrame | None:
    """Return distinct candidate registration numbers, or None if the index cannot be used.

    The candidates are a superset of the matches. Only the stems' posting lists are read, starting
    with the shortest, and each later list is filtered to the remaining candidates as it is scanned.
    """
    stems = [stem for stem in stems if len(stem) >= _PREFIX_LENGTH]
    if not stems or (unindexed := _get_unindexed_numbers(lake)) is None:
        return None
    prefixes = [stem[:_PREFIX_LENGTH] for stem in stems]
    one_row = lake.spark.range(0, 1, 1, 1)
    index = lake.read(NAME_INDEX, one_row.select(explode(lit(prefixes)).alias("start")))
    if len(stems) > 1:
        count_exprs = [count_if(_matches_prefix(stem)) for stem in stems]
        posting_counts = (
            index.filter(col("start").isin(prefixes)).agg(*count_exprs).first()
        )
        stems = [stem for _, stem in sorted(zip(posting_counts, stems))]

    candidates, *other_postings = (
        index.filter(_matches_prefix(stem)).select("reg_number") for stem in stems
    )
    for postings in other_postings:
        candidates = postings.join(
            broadcast_if_small(materialize(candidates)), "reg_number", "left_semi"
        )
    return (
        candidates.union(unindexed).union(one_row.select(lit(number_text))).distinct()
    )


def find_candidates_for_searches(lake: Lake, searches: DataFrame) -> DataFrame | None:
    """Batch version of `find_candidates`, for prepared searches that each have an indexable stem.

    Each search uses the postings of its rarest stem. Searches with the same stem share one lookup,
    so the cost scales with the number of distinct stems rather than the number of searches.
    """
    if (unindexed := _get_unindexed_numbers(lake)) is None:
        return None
    query_stems = materialize(
        searches.select("stems", explode("stems").alias("stem"))
        .filter(length("stem") >= _PREFIX_LENGTH)
        .withColumn("start", substring("stem", 1, _PREFIX_LENGTH))
        .distinct()
    )

    def read_postings(df: DataFrame) -> DataFrame:
        stems = materialize(df.select("start", "stem").distinct())
        index = lake.read(NAME_INDEX, stems)
        joined = broadcast_or_salted_join(
            index, stems, ["start"], spread_by=["reg_number"]
        )
        return joined.filter(startswith("word", "stem"))

    counts = materialize(read_postings(query_stems).groupBy("stem").count())
    with_counts = broadcast_or_salted_join(
        query_stems, counts, ["stem"], "left", spread_by=["stems"]
    )
    rarest_stems = keep_first(with_counts, ["stems"], [zeroifnull("count"), "stem"])
    candidates = read_postings(rarest_stems).select("reg_number")
    return materialize(
        candidates.union(unindexed).union(searches.select("number_text")).distinct()
    )
