"""Table storage for one installation: an input directory overlaid by the jobs' output directory.

Parquet can be neither updated nor safely overwritten, so every write goes to a new directory:

    <output>/tenders/00000001-<tag>-snapshot    all rows, partitioned as defined in `layout`
    <output>/tenders/00000002-<tag>-insert      appended rows
    <output>/tenders/00000003-<tag>-merge       upserts and deletes, by key
    <output>/tenders/00000034-<tag>-all-merge   all deltas since the snapshot, compacted into one

A write is committed by its _SUCCESS marker. An interrupted job therefore leaves the table
unchanged, and no data is ever physically deleted. The commit fails if another job has written the
table since this one read it, and the random tag prevents path collisions between concurrent jobs.
"""

import dataclasses
import math
import re
import threading
import uuid
from collections.abc import Iterator, Sequence
from datetime import date
from functools import cache, cached_property, partial
from itertools import takewhile
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tenderlake.operators.keys import keep_last, apply_updates
from tenderlake.operators.skew import is_small_table, prefilter_by_keys
from tenderlake.sources import folders, layout
from tenderlake.sources.dimensions import Dimensions
from tenderlake.sources.schemas import Table

# A table spread over more directories than this is compacted to keep reads cheap.
MAX_FOLDERS_READ = 32

# Minimum size of Spark's file splits.
_SPLIT_BYTES = 4 * 1024 * 1024
_FOLDER_NAME = re.compile(r"[0-9]{8}(-[0-9a-f]+)?-(snapshot|(all-)?(insert|merge))")


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. Its write is kept; rerun this job to add the remaining rows."""


class Lake:
    """Reads and writes declared tables. Without an output directory, writes go to scratch space.

    An input table is `<input>/<name>.parquet` (a file or directory) or an earlier job's output.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.input_dir = str(input_dir)
        self._output_dir = output_dir and str(output_dir)
        self._naming = threading.Lock()
        self._read_up_to: dict[str, str | None] = {}
        self._size_of = cache(partial(folders.size_in_bytes, spark))
        self._buckets_in = cache(partial(layout.bucket_count, spark))

    @property
    def output_dir(self) -> str:
        with self._naming:
            self._output_dir = self._output_dir or folders.new_scratch_path(
                self.spark, "output"
            )
        return self._output_dir

    @cached_property
    def dimensions(self) -> Dimensions:
        return Dimensions(self.read)

    def parts(self, table: Table) -> list[str]:
        """Return the files or directories that currently make up the table, oldest first."""
        output_paths = (
            self._current_folders(self._output_dir, table) if self._output_dir else []
        )
        self._read_up_to.setdefault(
            table.name, output_paths[-1] if output_paths else None
        )
        if paths := output_paths or self._current_folders(self.input_dir, table):
            return paths
        parquet_path = f"{self.input_dir}/{table.name}.parquet"
        return [parquet_path] if folders.exists(self.spark, parquet_path) else []

    def exists(self, table: Table) -> bool:
        return bool(self.parts(table))

    def bucket_count(self, table: Table) -> int:
        return self._bucket_count(table, self.parts(table))

    def read(
        self, table: Table, batch: DataFrame | None = None, since: date | None = None
    ) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the result.

        The keys in `batch` and the `since` date are used for partition pruning.
        """
        return self._read(table, batch, since)

    def _read(
        self,
        table: Table,
        batch: DataFrame | None,
        since: date | None = None,
        narrow: bool = False,
    ) -> DataFrame:
        paths = self.parts(table)
        if not paths:
            raise FileNotFoundError(
                f"There is no table {table.name} in {self.input_dir}."
            )
        base_paths = list(takewhile(lambda path: not path.endswith("-merge"), paths))
        df = self.scan(table, base_paths, batch, since)
        if base_paths != paths:
            # Spark cannot push later joins below this anti join, which may shuffle all its input.
            df = prefilter_by_keys(df, batch, table.bucket_by) if narrow else df
            changes = self._net_changes(table, paths[len(base_paths) :])
            unchanged = df.join(changes, list(table.key), "left_anti").selectExpr(
                table.columns
            )
            df = unchanged.union(
                changes.filter("removed IS NULL").selectExpr(table.columns)
            )
        if table.overlay and self.exists(table.overlay):
            df = apply_updates(df, self.read(table.overlay, batch), table.overlay.key)
        return df

    def read_or_empty(self, table: Table, batch: DataFrame | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(table, batch) if self.exists(table) else table.empty(self.spark)
        )

    def read_for(self, table: Table, batch: DataFrame) -> DataFrame:
        """Read a superset of the rows matching `batch` on `bucket_by`, ahead of an exact join."""
        if not self.exists(table):
            return table.empty(self.spark)
        return prefilter_by_keys(
            self._read(table, batch, narrow=True), batch, table.bucket_by
        )

    def read_parallel(self, table: Table, since: date | None = None) -> DataFrame:
        """Read the table for expensive per-row work, repartitioning if most cores would be idle."""
        df = self.read(table, since=since)
        cores = self.spark.sparkContext.defaultParallelism
        size_bytes = sum(map(self._size_of, self.parts(table)))
        return (
            df.repartition(cores, *table.key)
            if size_bytes / _SPLIT_BYTES < cores / 2
            else df
        )

    def highest_ids(self, table: Table) -> DataFrame:
        """Return rows that include the maximum of each of the table's `ids` columns.

        Multi-bucket snapshots are not scanned; their precomputed maximums are read instead.
        """
        paths = self.parts(table)
        if self._bucket_count(table, paths) > 1:
            paths[0] += "-highest"
        return self.scan(table, paths).select(*table.ids)

    def scan(
        self,
        table: Table,
        paths: Sequence[str],
        batch: DataFrame | None = None,
        since: date | None = None,
    ) -> DataFrame:
        """Read the raw rows of the given `parts`, including rows later updated or deleted."""
        if num_buckets := self._bucket_count(table, paths):
            df = layout.read_buckets(
                self.spark, table, paths[0], num_buckets, batch, since
            )
            return df.union(self.scan(table, paths[1:])) if paths[1:] else df
        if not paths:
            return table.empty(self.spark)
        return self.spark.read.schema(table.ddl).parquet(*paths)

    def start_afresh(self) -> None:
        """Reset write conflict tracking. Later writes must not depend on earlier reads."""
        self._read_up_to.clear()

    def replace(self, table: Table, df: DataFrame, min_buckets: int = 1) -> DataFrame:
        """Overwrite the table with `df`, and return the rows read back from storage."""
        path = self._write(table, table.conform(df), "snapshot", min_buckets)
        self._compact_if_scattered(table)
        return self.scan(table, [path])

    def insert(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df`, and return the inserted rows read back from storage."""
        if self._is_only_input(table):
            flagged = table.conform(df).withColumn("inserted", lit(True))
            combined = self.read(table).unionByName(flagged, allowMissingColumns=True)
            written = self.replace(table.with_flag("inserted"), combined)
            return written.filter("inserted").drop("inserted")
        if table.year_of and not self.exists(table):
            return self.replace(table, df)
        path = self._write(table, table.conform(df), "insert")
        self._compact_if_scattered(table)
        return self.scan(table, [path])

    def insert_missing(self, table: Table, df: DataFrame) -> DataFrame:
        """Idempotently insert one row for each key that is not already in the table."""
        key_columns = list(table.key)
        missing = table.conform(df).dropDuplicates(key_columns)
        if self.exists(table):
            existing = self.read(table)
            if not is_small_table(existing):
                missing = folders.materialize(missing)
                existing = prefilter_by_keys(
                    self.read(table, missing), missing, *key_columns
                )
            missing = missing.join(existing, key_columns, "left_anti")
        return self.insert(table, missing)

    def merge(
        self, table: Table, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert `df` and delete `removed` by key, writing only the changes."""
        self.adopt(table)
        changes = table.conform(df)
        if removed is not None:
            tombstones = table.conform(removed).withColumn("removed", lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(table, changes, "merge")
        self._compact_if_scattered(table)

    def exchange(self, table: Table, old_df: DataFrame, new_df: DataFrame) -> None:
        """Upsert `new_df` and delete the keys that are in `old_df` but not in `new_df`."""
        self.merge(table, new_df, old_df.join(new_df, list(table.key), "left_anti"))

    def adopt(self, table: Table) -> None:
        """Copy an input-only table to the output, so that the output is self-contained."""
        if self._is_only_input(table):
            self.compact(table)

    def compact(self, table: Table, min_buckets: int = 1) -> None:
        """Rewrite the table as a single snapshot that supersedes all earlier writes."""
        if not self._is_only_input(table):
            table = dataclasses.replace(table, overlay=None)
        self._write(table, self.read(table), "snapshot", min_buckets)

    def _net_changes(self, table: Table, paths: Sequence[str]) -> DataFrame:
        changes = self.scan(table.with_flag("removed"), paths)
        return keep_last(changes, table.key, ["_metadata.file_path"])

    def _compact_if_scattered(self, table: Table) -> None:
        """Compact the table if it has too many directories or too much unbucketed data.

        Every batch scans all unbucketed data. Until those scans add up to the size of the
        snapshot, it is cheaper to keep the snapshot and compact only the deltas.
        """
        paths = self.parts(table)
        num_buckets = self._bucket_count(table, paths)
        unbucketed_bytes = (
            sum(map(self._size_of, paths[num_buckets > 1 :])) if table.bucket_by else 0
        )
        max_bytes = layout.get_bucket_bytes(self.spark) * max(2, num_buckets / 4)
        if len(paths) <= MAX_FOLDERS_READ and unbucketed_bytes <= max_bytes:
            return
        num_batches = unbucketed_bytes / max(
            1, fmean(map(self._size_of, paths[2:] or paths))
        )
        if (
            num_buckets <= 1
            or unbucketed_bytes > max_bytes
            or num_batches * unbucketed_bytes / 2 > self._size_of(paths[0])
        ):
            self.compact(table)
        else:
            kind = (
                "merge" if any(path.endswith("-merge") for path in paths) else "insert"
            )
            self._write(table, self._net_changes(table, paths[1:]), f"all-{kind}")

    def _is_only_input(self, table: Table) -> bool:
        paths = self.parts(table)
        return bool(paths) and not paths[0].startswith(
            f"{self.output_dir}/{table.name}/"
        )

    def _bucket_count(self, table: Table, paths: Sequence[str]) -> int:
        may_have_buckets = table.bucket_by and paths and paths[0].endswith("-snapshot")
        return self._buckets_in(paths[0]) if may_have_buckets else 0

    def _write(
        self, table: Table, df: DataFrame, kind: str, min_buckets: int = 1
    ) -> str:
        names = self._folder_names(self.output_dir, table)
        paths = self.parts(table)
        num_buckets = 0
        version = int(names[-1].split("-")[0]) + 1 if names else 1
        path = f"{self.output_dir}/{table.name}/{version:08d}-{uuid.uuid4().hex[:8]}-{kind}"
        if table.bucket_by and kind == "snapshot":
            buckets_by_size = math.ceil(
                sum(map(self._size_of, paths)) / layout.get_bucket_bytes(self.spark)
            )
            num_buckets = max(
                min_buckets, buckets_by_size, self._bucket_count(table, paths)
            )
            writer = layout.bucketed_writer(table, df, num_buckets)
        else:
            writer = df.write.partitionBy(list(table.partition_by))
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(path)
        if table.ids and num_buckets > 1:
            max_ids = [F.max(name).alias(name) for name in table.ids]
            self.scan(table, [path]).agg(*max_ids).write.parquet(f"{path}-highest")
        self._mark_complete(table, path)
        return path

    def _mark_complete(self, table: Table, path: str) -> None:
        """Commit a write, checking for conflicts before and after creating the _SUCCESS marker.

        If two jobs commit concurrently, at least one of them detects the other.
        """
        expected_commit = self._read_up_to.pop(table.name)

        def has_conflict() -> bool:
            other_commits = (
                commit
                for commit in self._complete_folders(self.output_dir, table)
                if commit != path
            )
            return next(other_commits, None) != expected_commit

        if not has_conflict():
            file_system, marker = folders.hadoop_path(self.spark, f"{path}/_SUCCESS")
            file_system.create(marker, False).close()
            if not has_conflict():
                self._read_up_to[table.name] = path
                return
            file_system.delete(marker, False)
        raise ConcurrentWriteError(
            f"Another job has written {table.name} since this one read it."
        )

    def _folder_names(self, root: str, table: Table) -> list[str]:
        names = folders.list_child_names(self.spark, f"{root}/{table.name}")
        return [name for name in names if _FOLDER_NAME.fullmatch(name)]

    def _complete_folders(self, root: str, table: Table) -> Iterator[str]:
        """Return the committed directories, newest first."""
        paths = [
            f"{root}/{table.name}/{name}" for name in self._folder_names(root, table)
        ]
        return (
            path
            for path in reversed(paths)
            if folders.exists(self.spark, f"{path}/_SUCCESS")
        )

    def _current_folders(self, root: str, table: Table) -> list[str]:
        """Return the committed directories from the latest snapshot onward, oldest first.

        Deltas superseded by a compaction are skipped.
        """
        paths, required_suffix = [], ""
        for name in reversed(self._folder_names(root, table)):
            path = f"{root}/{table.name}/{name}"
            if name.endswith(required_suffix) and folders.exists(
                self.spark, f"{path}/_SUCCESS"
            ):
                paths.insert(0, path)
                if name.endswith("-snapshot"):
                    break
                required_suffix = "-snapshot" if "-all-" in name else ""
        return paths
