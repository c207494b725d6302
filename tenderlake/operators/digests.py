"""Order-sensitive hashing of the values in each group."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_sort,
    ceil,
    col,
    collect_list,
    struct,
)

from tenderlake.operators.sequences import with_row_number

VALUES_PER_STRETCH = 1_000
_GROUPS_PER_BATCH = 10_000


def _hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(pairs: Iterator[tuple[str, str]]) -> str:
        digest = hashlib.sha256()
        for _, value in pairs:
            digest.update(value.encode())
        return digest.hexdigest()

    pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
    group_digests = (
        (key, compute_digest(group)) for key, group in groupby(pairs, itemgetter(0))
    )
    for chunk in batched(group_digests, _GROUPS_PER_BATCH):
        keys, digests = zip(*chunk)
        yield pa.record_batch({"key": keys, "digest": digests})


def compute_ordered_digests(
    df: DataFrame, key: str, order_by: str, value: str, name: str
) -> DataFrame:
    """Compute the SHA-256 of each key's values, concatenated in order.

    Hashing is sequential, so sorting and concatenation are distributed across the cluster,
    and only the resulting text chunks are streamed through the hash in order.
    """
    chunk_text = array_join(
        array_sort(collect_list(struct("position", value)))[value], ""
    )
    return (
        with_row_number(df.select(key, order_by, value), [key], [order_by], "position")
        .groupBy(key, ceil(col("position") / VALUES_PER_STRETCH).alias("stretch"))
        .agg(chunk_text.alias("text"))
        .repartition(key)
        .sortWithinPartitions(key, "stretch")
        .select(key, "text")
        .mapInArrow(_hash_groups, "key string, digest string")
        .toDF(key, name)
    )
