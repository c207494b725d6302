"""Helpers for reading a feed directory as a stream and processing it in micro-batches.

Every batch handler in this package is idempotent: it compares the batch with the tables to decide
what to write, so replaying a batch after a restart is safe. No watermarks are used, because a
tender can reappear after any length of time, and late rows are never dropped.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tenderlake.sources.download_log import with_source_file
from tenderlake.sources.folders import materialize, scratch_scope
from tenderlake.sources.lake import ConcurrentWriteError, Lake
from tenderlake.sources.schemas import DOWNLOADS, Table

_STATE_STORE_PARTITIONS = 8

# Maximum number of times a batch is retried after a write conflict with another job.
_MAX_RETRIES = 3


def read_feed(
    spark: SparkSession, table: Table, feed_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, oldest first, using the table's schema.

    Downloads also get a `source_file` column. Streams reread the content from that file instead
    of storing a copy, so files in the downloads feed must be retained.
    """
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(str(feed_dir))
    return with_source_file(stream) if table == DOWNLOADS else stream


def watch_table_files(lake: Lake, table: Table) -> DataFrame:
    """Stream the `path` of each file added to a table by any job, without opening the files."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"

    def stream_paths(root: str) -> DataFrame:
        reader = lake.spark.readStream.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        path_glob = f"{root}/{{{table.name},{table.name}.parquet}}"
        return reader.schema(schema).load(path_glob).select("path")

    return reduce(
        DataFrame.union,
        map(stream_paths, dict.fromkeys([lake.input_dir, lake.output_dir])),
    )


def run_step(lake: Lake, step: Callable[[], None]) -> None:
    """Run an idempotent step against the latest table state, retrying on write conflicts."""
    for retries_left in range(_MAX_RETRIES, -1, -1):
        lake.start_afresh()
        try:
            return step()
        except ConcurrentWriteError:
            if not retries_left:
                raise


def _build_stream_writer(
    stream: DataFrame,
    lake: Lake,
    name: str,
    handler: Callable[[DataFrame], None],
    every: str | None,
) -> DataStreamWriter:
    def process_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope():
            materialized_batch = materialize(batch, lake.spark)
            run_step(lake, partial(handler, materialized_batch))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{lake.output_dir}/checkpoints/{name}")
        .trigger(**trigger)
    )


def start_batches(
    stream: DataFrame,
    lake: Lake,
    name: str,
    handler: Callable[[DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each materialized batch to `handler`, resuming from its checkpoint.

    With a trigger interval such as '12 hours', the query runs until stopped. Without one, it
    processes all available data and terminates.
    """
    return _build_stream_writer(stream, lake, name, handler, every).start()


def run_batches(
    stream: DataFrame,
    lake: Lake,
    name: str,
    handler: Callable[[DataFrame], None],
    every: str | None,
) -> None:
    """Call `start_batches` and block until the query terminates."""
    start_batches(stream, lake, name, handler, every).awaitTermination()


def run_streaming_aggregate(
    aggregate: DataFrame, lake: Lake, table: Table, every: str | None
) -> None:
    """Run a low-cardinality streaming aggregation and upsert the changed groups into a table."""
    writer = _build_stream_writer(
        aggregate, lake, table.name, partial(lake.merge, table), every
    )
    # Spark creates one state store per shuffle partition, using the value set at query start.
    conf_key = "spark.sql.shuffle.partitions"
    original_value = lake.spark.conf.get(conf_key)
    lake.spark.conf.set(conf_key, _STATE_STORE_PARTITIONS)
    try:
        query = writer.outputMode("update").start()
    finally:
        lake.spark.conf.set(conf_key, original_value)
    query.awaitTermination()
