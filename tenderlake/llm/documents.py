"""Helpers for joining per-document results back to the input rows.

Operators work on narrow tables whose `doc` column is the `document_key`. Text is shuffled only when
such a table is joined back and is too large to broadcast. Filtering or replicating documents avoids
the shuffle even then, by using id bitmaps.
"""

import threading
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tenderlake.llm.expressions import index_range
from tenderlake.operators.skew import (
    nullify_unmatched,
    fits_broadcast,
    bitmap_position,
    prefilter_by_ids,
)
from tenderlake.sources.folders import materialize, scratch_scope

KEY_TYPE = "struct<id: bigint, text_hash: bigint>"

_NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shuffle_cleanup_lock = threading.Lock()
_saved_cleanup_settings: dict[SparkSession, list[str]] = defaultdict(list)


def document_key(*extra_cols: Column | str) -> Column:
    """Build the key that identifies and orders documents: id, text hash and `extra_cols`."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL))
    return struct(
        doc_id.alias("id"), xxhash64("text").alias("text_hash"), *extra_cols
    ).alias("doc")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `doc` key and `text` of every row, replacing null text with ''."""
    return docs.select(document_key(), coalesce("text", lit("")).alias("text"))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query. The last context to exit restores the config."""
    with _shuffle_cleanup_lock:
        _saved_cleanup_settings[spark].append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_cleanup_settings[spark].pop())
            if not _saved_cleanup_settings[spark]:
                del _saved_cleanup_settings[spark]


def materialized[**P](find: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a DataFrame function to materialize its result in the shared folder.

    Intermediate tables are deleted when it returns, and shuffle files after each step is written.
    """

    @wraps(find)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        input_df = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        )
        caller_context = copy_context()
        with _shuffle_cleanup_enabled(input_df.sparkSession), scratch_scope():
            return caller_context.run(materialize, find(*args, **kwargs))

    return wrapper


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `docs`."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def annotate(
    docs: DataFrame,
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]] | None = None,
    key: Column | None = None,
) -> DataFrame:
    """Left join `annotations`, which must have at most one row per document, onto `docs`.

    `build_columns` derives the new columns from a struct of the annotations, which is null for
    unmatched documents. Pass `key` if `annotations.doc` is not the default `document_key`.
    """
    join_key = unique_column_name(docs, "doc")
    struct_col = unique_column_name(docs, "found")
    names = annotations.drop("doc").columns
    packed = annotations.select(
        col("doc").alias(join_key), struct(*names).alias(struct_col)
    )
    new_cols = (
        build_columns(col(struct_col))
        if build_columns
        else {name: col(struct_col)[name] for name in names}
    )
    return (
        docs.withColumn(join_key, document_key() if key is None else key)
        .join(
            broadcast(packed) if fits_broadcast(annotations) else packed,
            join_key,
            "left",
        )
        .withColumns(dict(new_cols))
        .drop(join_key, struct_col)
    )


def _join_copy_counts(rows: DataFrame, counts: DataFrame) -> DataFrame:
    return rows.join(counts, "doc", "left").withColumn(
        "copies", coalesce("copies", lit(1))
    )


def _join_copy_counts_by_bitmap(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add copy counts like `_join_copy_counts`, using id bitmaps of bounded size.

    A key-only join first resolves the count for each bitmap position. One bitmap per binary digit
    of the count then marks where it differs from 1. Rows fall back to the join only when documents
    with different counts collide on a position, which requires equal ids or ids spanning a billion.
    """
    rows = rows.withColumn("id", bitmap_position("doc.id"))
    candidate_keys = (
        prefilter_by_ids(rows, counts.select("doc.id"), "id")
        .select("id", "doc")
        .distinct()
    )
    xor_mask = when(F.min("copies") == F.max("copies"), F.min("copies").bitwiseXOR(1))
    masks = materialize(
        _join_copy_counts(candidate_keys, counts)
        .groupBy("id")
        .agg(xor_mask.alias("change"))
    )
    combined_mask, num_collisions = masks.agg(
        bit_or("change"), count_if(isnull("change"))
    ).first()

    resolved = rows.withColumn("copies", lit(1))
    collisions = masks.filter("change IS NULL")
    for bit in (1 << shift for shift in range((combined_mask or 0).bit_length())):
        ids_to_flip = masks.filter(col("change").bitwiseAND(bit) != 0)
        flagged = nullify_unmatched(
            resolved.withColumn("flip", lit(bit)), ids_to_flip, "id", "flip"
        )
        resolved = flagged.withColumn(
            "copies", col("copies").bitwiseXOR(zeroifnull("flip"))
        )
    if not num_collisions:
        return resolved
    flagged = nullify_unmatched(
        resolved.withColumn("doubt", lit(True)), collisions, "id", "doubt"
    )
    joined = _join_copy_counts(prefilter_by_ids(rows, collisions, "id"), counts)
    return flagged.filter("doubt IS NULL").select(joined.columns).union(joined)


def replicate_rows(
    docs: DataFrame, counts: DataFrame, key: Column | None = None
) -> DataFrame:
    """Emit each row `counts.copies` times, or once if its `doc` is missing from `counts`."""
    rows = docs.select(document_key() if key is None else key, struct("*")).toDF(
        "doc", "row"
    )
    counts = counts.select("doc", "copies")
    if fits_broadcast(counts):
        with_counts = _join_copy_counts(rows, broadcast(counts))
    else:
        with_counts = _join_copy_counts_by_bitmap(rows, counts)
    return with_counts.select("row", explode(index_range(col("copies")))).select(
        "row.*"
    )


def exclude_documents(
    docs: DataFrame, excluded: DataFrame, key: Column | None = None
) -> DataFrame:
    """Return the rows whose document key is not in `excluded.doc`."""
    join_key = unique_column_name(docs, "doc")
    excluded_keys = excluded.select(col("doc").alias(join_key))
    if not fits_broadcast(excluded_keys):
        return replicate_rows(docs, excluded.withColumn("copies", lit(0)), key)
    keyed = docs.withColumn(join_key, document_key() if key is None else key)
    return keyed.join(broadcast(excluded_keys), join_key, "left_anti").drop(join_key)


def exclude_and_deduplicate(
    docs: DataFrame, excluded: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Drop the `excluded` documents and keep a single row for each document in `duplicates`."""
    if duplicates.isEmpty():
        return exclude_documents(docs, excluded)
    rows = docs.select(document_key(), struct("*").alias("row"))
    deduplicated = (
        prefilter_by_ids(
            rows.withColumn("id", col("doc.id")), duplicates.select("doc.id"), "id"
        )
        .join(duplicates.select("doc"), "doc", "left_semi")
        .groupBy("doc")
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    remaining = exclude_documents(
        docs, excluded.select("doc").union(duplicates.select("doc"))
    )
    return remaining.union(deduplicated.select("row.*"))
