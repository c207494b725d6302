"""Bookmarks for incrementally processing data written since a job's last run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from tenderlake.sources import folders
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import TENDERS, Table


class Bookmark:
    """Tracks the parts of `table` that are not yet recorded as processed in `state_table`.

    `table` defaults to the catalogue and is read from `source` if given, otherwise from `lake`.
    """

    def __init__(
        self,
        lake: Lake,
        state_table: Table,
        source: Lake | None = None,
        table: Table = TENDERS,
    ):
        self._lake = lake
        self._notes = state_table
        self._source = source or lake
        self._table = table
        self._parts = {self._stamp(path): path for path in self._source.parts(table)}
        processed = (
            {row.part for row in lake.read(state_table).collect()}
            if lake.exists(state_table)
            else set()
        )
        self.unread = [
            path for part_id, path in self._parts.items() if part_id not in processed
        ]

    def _stamp(self, path: str) -> str:
        """Return an id for this version of a part. Only a plain input table can change in place."""
        spark = self._lake.spark
        part_id = folders.qualify_path(spark, path)
        if path.endswith(".parquet"):
            part_id += f" {folders.size_in_bytes(spark, path)} {folders.get_modification_time(spark, path)}"
        return part_id

    @property
    def is_at_start(self) -> bool:
        """Whether every part is unprocessed, which is also the case after each new snapshot."""
        return len(self.unread) == len(self._parts)

    def rows(self) -> DataFrame:
        """Return the rows in unprocessed parts. Some may have since been updated or deleted."""
        return self._source.scan(self._table, self.unread)

    def advance(self) -> None:
        """Mark the parts as processed. If the job stops before this call, they are reprocessed."""
        if self.unread:
            parts = explode(lit(list(self._parts))).alias("part")
            self._lake.replace(
                self._notes, self._lake.spark.range(0, 1, 1, 1).select(parts)
            )
