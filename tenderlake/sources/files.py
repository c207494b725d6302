"""DataFrame readers for raw files: directory trees of saved pages, and JSON Lines exports."""

from functools import reduce

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, when

from tenderlake.operators.payloads import flat_map
from tenderlake.sources.folders import materialize
from tenderlake.sources.objects import ObjectStore
from tenderlake.sources.schemas import Table

# The overhead of a task and its output file is comparable to listing hundreds of small directories.
_PATHS_PER_TASK = 2_000
_ENTRY_COLUMNS = {"path": "string", "kind": "string", "size_bytes": "bigint"}


def _repartition_paths(paths: DataFrame) -> DataFrame:
    """Repartition by path count rather than data size, as paths are small but costly to process."""
    num_paths = paths.count()
    num_cores = paths.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(1, min(num_paths, num_cores), num_paths // _PATHS_PER_TASK)
    return paths.select("path").repartition(num_partitions, "path")


def list_files(
    spark: SparkSession, store: ObjectStore, directory: str = ""
) -> DataFrame:
    """Recursively list the full `path` and `size_bytes` of every file under a store directory.

    The listing runs breadth-first on the executors. Spark's binaryFile source would hold the whole
    listing in one process, and it skips empty files. Only the store's root has to exist.
    """

    def list_children(parent: str) -> list[tuple[str, str, int | None]]:
        selector = fs.FileSelector(parent, allow_not_found=parent != store.root)
        entries = store.file_system.get_file_info(selector)
        return [(entry.path, entry.type.name, entry.size) for entry in entries]

    start_path = lit(f"{store.root}/{directory}".rstrip("/")).alias("path")
    levels = []
    pending = spark.range(1, numPartitions=1).select(start_path)
    while not pending.isEmpty():
        listing = flat_map(
            _repartition_paths(pending),
            list_children,
            ["path"],
            _ENTRY_COLUMNS,
            store.threads,
        )
        levels.append(materialize(listing))
        pending = levels[-1].filter(col("kind") == fs.FileType.Directory.name)
    entries = reduce(DataFrame.union, levels)
    return entries.filter(col("kind") == fs.FileType.File.name).drop("kind")


def read_file_tree(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Return the `path` and full `content` of every file under `root` that ends in `suffix`."""
    store = ObjectStore(spark, root)

    def read_content(path: str) -> list[tuple[bytes]]:
        return [(store.get(path.removeprefix(f"{store.root}/")),)]

    files = list_files(spark, store).filter(col("path").endswith(suffix))
    return flat_map(
        _repartition_paths(files), read_content, ["path"], {"content": "binary"}
    )


def read_json_lines(
    spark: SparkSession, directory: str, table: Table, required_columns: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    """Return an export's valid rows and, separately, each corrupt `line` with its `source_file`.

    A line is corrupt if it cannot be parsed with the table's schema or lacks a required value.
    """
    options = {"columnNameOfCorruptRecord": "unparsed"}
    record = from_json("value", f"{table.ddl}, unparsed string", options)
    is_corrupt = col("record.unparsed").isNotNull()
    for name in required_columns:
        is_corrupt |= col("record")[name].isNull()
    parsed = materialize(
        spark.read.text(directory, lineSep="\n")
        .select(
            "value",
            record.alias("record"),
            col("_metadata.file_path").alias("source_file"),
        )
        .select("record", "source_file", when(is_corrupt, col("value")).alias("line"))
    )
    valid = parsed.filter(col("line").isNull()).select("record.*").drop("unparsed")
    return valid, parsed.filter(col("line").isNotNull()).select("source_file", "line")
