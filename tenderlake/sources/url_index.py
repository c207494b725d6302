"""A secondary index on URL for tables bucketed by registration number.

Detail pages, documents pages and downloads carry only a URL, while the cards, tenders and links
that reference them are bucketed by number. Once such a table exceeds one bucket, its (URL, number)
pairs are written to an index bucketed by URL, so a batch reads only the buckets for its own URLs.

The index is rebuilt lazily after each snapshot of its table. Later writes are scanned rather than
indexed, as they are on every read of the table. Batches therefore need no incremental index writes,
and neither an interruption nor another writer can cause a lookup to miss a row.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tenderlake.operators.skew import broadcast_or_salted_join
from tenderlake.sources.bookmarks import Bookmark
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import Table, url_index_tables


@dataclass(frozen=True)
class UrlIndex:
    """Maps the `url` of a table's rows to their `bucket_by` values. Null URLs never match."""

    table: Table
    url: Callable[[], Column] = lambda: col("url")

    def numbers(self, lake: Lake, batch: DataFrame) -> DataFrame:
        """Return the `bucket_by` values of all rows whose `url` appears in the batch.

        The result may contain duplicates, and stale entries for rows updated or deleted since the
        last snapshot. Callers should recompute each number from its current rows.
        """
        urls = batch.select("url").distinct()
        bucket_col = self.table.bucket_by
        entries = self._entries_for(lake, urls)
        matches = broadcast_or_salted_join(
            entries, urls, ["url"], "left_semi", spread_by=[bucket_col]
        )
        return matches.select(bucket_col)

    def _entries(self, df: DataFrame) -> DataFrame:
        return df.select(self.url().alias("url"), self.table.bucket_by).dropna()

    def _entries_for(self, lake: Lake, urls: DataFrame) -> DataFrame:
        num_buckets = lake.bucket_count(self.table)
        if num_buckets <= 1:
            return self._entries(lake.read_or_empty(self.table))
        index_table, bookmark_table = url_index_tables(self.table)
        bookmark = Bookmark(lake, bookmark_table, table=self.table)
        if not bookmark.is_at_start:
            return lake.read(index_table, urls).union(self._entries(bookmark.rows()))
        lake.replace(
            index_table, self._entries(bookmark.rows()).distinct(), num_buckets
        )
        bookmark.advance()
        return lake.read(index_table, urls)
