"""Jobs that ingest raw crawler output files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count,
    flatten,
    length,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    sha2,
    zeroifnull,
)

from tenderlake.sources.files import read_file_tree, read_json_lines
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import DAMAGED_LINES, RAW_TENDERS, SAVED_PAGES


def import_page_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a tree of <yyyy-mm-dd>/<fetch_id>.html files into saved_pages and return page metadata.

    Other files are ignored. A page whose path does not match the pattern has a null ID or date.
    """
    pages = read_file_tree(spark, input_dir, ".html").select(
        "path",
        regexp_extract("path", r"([^/]*)\.html$", 1)
        .try_cast("bigint")
        .alias("fetch_id"),
        regexp_extract("path", "([^/]*)/[^/]*$", 1)
        .try_cast("date")
        .alias("fetch_date"),
        octet_length("content").alias("size_bytes"),
        make_valid_utf8(col("content").cast("string")).alias("html"),
    )
    return (
        Lake(spark, input_dir, output_dir)
        .replace(SAVED_PAGES, pages)
        .select(
            "fetch_id",
            "fetch_date",
            "size_bytes",
            length("html").cast("bigint").alias("char_count"),
            sha2("html", 256).alias("sha256"),
        )
    )


def import_record_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of JSON Lines files into raw_tenders and return a summary of each record.

    Numbers are kept as strings. Malformed lines go to damaged_lines intact, never partially loaded.
    """
    lake = Lake(spark, input_dir, output_dir)
    valid_records, malformed_lines = read_json_lines(
        spark, input_dir, RAW_TENDERS, ("record_id", "fetched_at")
    )
    lake.replace(DAMAGED_LINES, malformed_lines)
    file_names = array_compact(flatten(array_compact("attached_files")))
    return (
        lake.replace(RAW_TENDERS, valid_records)
        .groupBy(
            "record_id",
            "fetched_at",
            "reg_number",
            "price",
            "stage",
            "description",
            zeroifnull(array_size(file_names)).cast("bigint").alias("file_name_count"),
        )
        .agg(count("*").alias("copies"))
    )
