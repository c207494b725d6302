"""Exact deduplication in which only the rows that may have a copy are shuffled.

Texts are read once, into a table of SHA-256 digests. The first pass over it fills a blocked Bloom
filter, each block in one task. A row sends its block a *probe* of 32 bits, in a packed list, and a
probe whose bits are all set already may be a repeat. Only those go into a second filter, which thus
grows with the repeated texts and not with the corpus, and is broadcast.

The second pass looks every digest up where it lies. A row that misses the filter is certainly
alone, and passes straight through. The others are grouped by digest, which also clears the false
alarms. The number of jobs is the same at any size.
"""

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from tenderlake.llm.documents import document_key, materialized, exclude_and_deduplicate
from tenderlake.llm.expressions import ascii_lower
from tenderlake.llm.word_arrays import run_starts
from tenderlake.operators.bloom import build_filter, probe_filter
from tenderlake.operators.skew import broadcast_or_salted_join
from tenderlake.sources.folders import materialize

# The largest filter of repeats that is broadcast. It is made for 33 million repeated texts. With
# more it lets more lone rows into the shuffle: 1 in 5 at four times as many. Results are the same.
MAX_FILTER_BYTES = 64 * 1024 * 1024

# The first filter has a block for every so many rows, and errs on under 1 in 1,000 of them.
BLOCK_ROWS = 2**20
_BLOCK_BITS = 16 * BLOCK_ROWS

# Odd numbers that spread a probe over its block, one for each bit that it sets.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32
)

_MAX_BUFFERED_BATCHES = 200


def _pack_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A list of probes for each block. Two stand for any number of equal ones."""
    for some in batched(batches, _MAX_BUFFERED_BATCHES):
        given = np.concatenate([batch["probe"].to_numpy() for batch in some])
        distinct, counts = np.unique(given, return_counts=True)
        probes = np.repeat(distinct, np.minimum(counts, 2))
        starts = run_starts(probes >> 32)
        lists = pa.ListArray.from_arrays(
            np.append(starts, len(probes)), probes.astype(np.int32)
        )
        yield pa.record_batch({"block": probes[starts] >> 32, "probes": lists})


def _insert_probes(seen: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Set the probes' bits in a block, and return those that may have come before."""
    distinct, counts = np.unique(probes, return_counts=True)
    bits = np.outer(distinct, _HASH_MULTIPLIERS).astype(np.int64) * len(seen) >> 32
    repeats = (counts > 1) | seen[bits].all(axis=1)
    seen[bits] = True
    return distinct[repeats].astype(np.int64)


def _find_candidate_probes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """The probes that may repeat, from lists in the order of their blocks. One block is held."""
    current = seen = None
    for batch in batches:
        blocks = batch["block"].to_numpy()
        for block in np.unique(blocks):
            if block != current:
                current, seen = block, np.zeros(_BLOCK_BITS, bool)
            probes = batch["probes"].filter(blocks == block).flatten().to_numpy()
            yield pa.record_batch(
                {"probe": block << 32 | _insert_probes(seen, probes.view(np.uint32))}
            )


def flag_candidate_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = ascii_lower,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Each row's `doc`, `doc_id` and `text_sha256`, and whether the filter holds it `suspect`.

    `row_no` tells repeated rows apart. It is written down at once, so lost tasks cannot change it.
    """
    digest = sha2(normalize(coalesce("text", lit(""))), 256).alias("text_sha256")
    row_no = monotonically_increasing_id().alias("row_no")
    digests = materialize(docs.select(document_key(), "doc_id", digest, row_no))
    blocks = digests.count() // BLOCK_ROWS + 1
    probed = digests.withColumn(
        "probe", pmod(xxhash64("text_sha256"), lit(blocks << 32))
    )
    # False alarms depend on the order of arrival, so they too are written down.
    repeats = materialize(
        probed.select("probe")
        .mapInArrow(_pack_probes, "block bigint, probes array<int>")
        .repartition(blocks, "block")
        .sortWithinPartitions("block")
        .mapInArrow(_find_candidate_probes, "probe bigint")
    )
    shards = broadcast(materialize(build_filter(repeats, "probe", max_filter_bytes)))
    return materialize(probe_filter(probed, "probe", shards, "suspect").drop("probe"))


@materialized
def find_copies(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = ascii_lower,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """For every row, its `doc`, `doc_id`, `text_sha256`, `keep_id`, `group_size` and `kept`.

    Texts are equal if `normalize` makes them identical, and null counts as empty. Of equal texts
    exactly one row is kept: the one with the largest id, which is the group's `keep_id`. A null
    id wins only where there is no other. Repeated rows count one by one, and only one of them can
    be kept. For other odd input see `tenderlake.llm`.
    """
    screened = flag_candidate_duplicates(docs, normalize, max_filter_bytes)
    alone = screened.filter("NOT suspect").withColumns(
        {
            "keep_id": col("doc_id"),
            "group_size": lit(1).cast("bigint"),
            "kept": lit(True),
        }
    )
    suspects = screened.filter("suspect")
    groups = suspects.groupBy("text_sha256").agg(
        F.max(struct("doc_id", "doc", "row_no")).alias("keeper"),
        count("*").alias("group_size"),
    )
    grouped = broadcast_or_salted_join(
        suspects, materialize(groups), ["text_sha256"], spread_by=["row_no"]
    )
    kept = col("row_no") == col("keeper.row_no")
    settled = grouped.withColumns({"keep_id": col("keeper.doc_id"), "kept": kept})
    return alone.unionByName(settled.drop("keeper")).drop("suspect", "row_no")


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = ascii_lower,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """The rows, unchanged, that `find_copies` keeps."""
    grouped = find_copies(docs, normalize, max_filter_bytes).filter("group_size > 1")
    fates = grouped.groupBy("doc").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    return exclude_and_deduplicate(
        docs, fates.filter("NOT kept"), fates.filter("kept AND rows > 1")
    )
