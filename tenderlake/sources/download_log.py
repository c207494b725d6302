"""Deferred payload reads for selected rows of the download log.

Downloads are first selected by their metadata columns and tagged with their source file. Only
those files are read again, with id range filters pushed down to skip unneeded row groups.
"""

import math
import re
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tenderlake.sources.schemas import DOWNLOADS

# Maximum number of id ranges pushed down to the scan.
_ID_RANGES = 64


def with_source_file(downloads: DataFrame) -> DataFrame:
    """Add `source_file` to a batch or streaming read of the download log."""
    return downloads.withColumn("source_file", col("_metadata.file_path"))


def _escape_glob_path(uri: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def reopen(downloads: DataFrame) -> DataFrame:
    """Read download_id and payload for rows from `with_source_file`. May include nearby rows."""
    id_bounds = F.min("download_id").alias("low"), F.max("download_id").alias("high")
    files = sorted(
        downloads.groupBy("source_file").agg(*id_bounds).collect(),
        key=lambda file: file.low,
    )
    log_df = DOWNLOADS.empty(downloads.sparkSession)
    if files:
        range_filters = [
            f"download_id BETWEEN {batch[0].low}L AND {max(file.high for file in batch)}L"
            for batch in batched(files, math.ceil(len(files) / _ID_RANGES))
        ]
        reader = downloads.sparkSession.read.schema(DOWNLOADS.ddl)
        log_df = reader.parquet(
            *(_escape_glob_path(file.source_file) for file in files)
        )
        log_df = log_df.filter(" OR ".join(range_filters))
    return log_df.select("download_id", "payload")
