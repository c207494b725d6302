"""Partition layout for snapshots of tables that are looked up by key:

    <snapshot>/buckets=64/bucket=13/placement_year=2024/

Rows are hash-bucketed on one column, and the bucket count grows with the table. A lookup therefore
reads one fixed-size bucket per key, however much history the table holds. Files are sorted by the
same column, which lets Parquet skip most of a bucket in a point lookup.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64, year

from tenderlake.sources import folders
from tenderlake.sources.schemas import Table

BUCKET_SETTING = "spark.tenderlake.bucketBytes"
DEFAULT_BUCKET_BYTES = 64 * 1024 * 1024


def get_bucket_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKET_SETTING, str(DEFAULT_BUCKET_BYTES)))


def bucket_column(table: Table, num_buckets: int) -> Column:
    bucket_key = col(table.bucket_by).cast(table.types[table.bucket_by])
    return pmod(xxhash64(bucket_key), lit(num_buckets)).cast("int").alias("bucket")


def _year_column_name(table: Table) -> str:
    return table.year_of.replace("_date", "_year")


def bucket_count(spark: SparkSession, snapshot: str) -> int:
    """Return the number of buckets in a snapshot, or 0 if it is not bucketed."""
    names = [
        name
        for name in folders.list_child_names(spark, snapshot)
        if name.startswith("buckets=")
    ]
    return int(names[0].removeprefix("buckets=")) if names else 0


def bucketed_writer(table: Table, df: DataFrame, num_buckets: int) -> DataFrameWriter:
    partitions = {
        "buckets": lit(num_buckets),
        "bucket": bucket_column(table, num_buckets),
    }
    if table.year_of:
        partitions[_year_column_name(table)] = year(table.year_of)
    df = df.withColumns(partitions)
    if num_buckets > 1:
        # Unlike a plain repartition, this splits a hot key's bucket across several tasks.
        df = df.hint("rebalance", "bucket")
    return df.sortWithinPartitions(*partitions, table.bucket_by).write.partitionBy(
        *partitions
    )


def read_buckets(
    spark: SparkSession,
    table: Table,
    snapshot: str,
    num_buckets: int,
    batch: DataFrame | None = None,
    since: date | None = None,
) -> DataFrame:
    """Read a snapshot, optionally pruning buckets by the keys in `batch` and years by `since`."""
    paths = [snapshot]
    if batch is not None and num_buckets > 1:
        buckets = batch.select(bucket_column(table, num_buckets)).distinct().collect()
        if 2 * len(buckets) <= num_buckets:
            paths = [
                f"{snapshot}/buckets={num_buckets}/bucket={row.bucket}"
                for row in buckets
            ]
            paths = [path for path in paths if folders.exists(spark, path)]
    if not paths:
        return table.empty(spark)
    df = spark.read.schema(table.ddl).option("basePath", snapshot).parquet(*paths)
    if since:
        df = df.filter(col(_year_column_name(table)) >= since.year)
    return df.selectExpr(table.columns)
