"""Near-duplicate clustering with SimHash, using a deletion-variant index of the fingerprints.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, at least one
segment differs by at most one bit. Masking that bit with a wildcard makes the segments equal, so an
equi-join on all single-wildcard variants finds every matching pair. For d = 4 the join keys have
20 or 21 bits, versus 12 or 13 with five exact segments, which yields far fewer false positives.

The index stores posting lists of the distinct fingerprints that share a segment value. Frequent
values are split across several short lists. Joined lists are compared pairwise, and each task emits
only enough edges to preserve connectivity, which avoids quadratic output for large clusters.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tenderlake.llm.documents import (
    annotate,
    document_key,
    materialized,
    exclude_and_deduplicate,
)
from tenderlake.operators.components import connected_components
from tenderlake.operators.skew import broadcast_or_salted_join
from tenderlake.sources.folders import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Approximate maximum number of fingerprints per posting list.
POSTING_SIZE = 4_096

_BITS = 64
_SEED = 42
_CHUNK_SHINGLES = 32_768
_CHUNK_PAIRS = 262_144


def _fingerprint(text: bytes, width: int) -> int:
    words = text.lower().split()
    width = min(width, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, num_shingles, _CHUNK_SHINGLES):
        shifted = (words[i : i + _CHUNK_SHINGLES] for i in range(start, start + width))
        hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED))
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
            -1, _BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash from the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and A-Z are lowercased. A shingle is `shingle_words`
    consecutive words joined by spaces, or all the words of a shorter text. Shingles are weighted
    by frequency. A text with no words has fingerprint zero.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_fingerprint(x.as_py() or b"", shingle_words) for x in texts), "int64"
        )

    return simhash(text.cast("binary"))


def _bit_mask(low: int, high: int) -> int:
    """Return a signed 64-bit mask with the bits in [`low`, `high`) set."""
    return int.from_bytes((2**high - 2**low).to_bytes(_BITS // 8), signed=True)


def _bigint_array(values: list[int]) -> Column:
    return lit(values).cast("array<bigint>")


def _build_postings(
    prints: DataFrame, segments: list[tuple[int, int]], posting_size: int
) -> DataFrame:
    """Collect `members` per (`segment`, `value`, `part`), with their AND (`all`) and OR (`any`)."""
    masks = _bigint_array([_bit_mask(*bounds) for bounds in segments])
    values = transform(masks, lambda mask: mask.bitwiseAND(col("fingerprint")))
    entries = prints.select("fingerprint", posexplode(values).alias("segment", "value"))
    join_keys = ["segment", "value"]
    hot_keys = materialize(
        entries.groupBy(*join_keys).count().filter(col("count") > posting_size)
    )
    part = zeroifnull(pmod(xxhash64("fingerprint"), ceil(col("count") / posting_size)))
    return (
        broadcast_or_salted_join(
            entries, hot_keys, join_keys, "left", spread_by=["fingerprint"]
        )
        .groupBy(*join_keys, part.alias("part"))
        .agg(
            collect_list("fingerprint").alias("members"),
            bit_and("fingerprint").alias("all"),
            bit_or("fingerprint").alias("any"),
        )
    )


def _candidate_posting_pairs(
    postings: DataFrame, segments: list[tuple[int, int]], distance: int
) -> DataFrame:
    """Return `left` and `right` posting lists whose segment values differ by at most one bit."""
    masks = array(
        *(
            _bigint_array([_bit_mask(bit, bit + 1) for bit in range(*bounds)])
            for bounds in segments
        )
    )
    # Equal segments would match on every wildcard, so join them only once, on the zero mask.
    variants = postings.withColumn(
        "wildcard", explode(array_append(masks[col("segment")], 0))
    )
    masked_bit = col("value").bitwiseAND(col("wildcard"))
    variant = col("value").bitwiseOR(col("wildcard")).alias("variant")
    columns = ["segment", "wildcard", variant, "part", "members", "all", "any"]
    left = variants.filter(masked_bit == 0).select(columns).alias("a")
    right = variants.filter(masked_bit == col("wildcard")).select(columns).alias("b")
    return (
        left.join(right, ["segment", "wildcard", "variant"])
        .filter(
            "wildcard != 0 OR a.part < b.part OR a.part = b.part AND size(a.members) > 1"
        )
        # Prune by a lower bound on Hamming distance: the bits that differ in every member pair.
        .filter(expr("bit_count(a.all & ~b.any | b.all & ~a.any)") <= distance)
        .repartition("segment", "wildcard", "variant", "a.part", "b.part")
        .selectExpr("a.members AS left", "b.members AS right")
    )


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to edges linking each fingerprint to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes[roots], nodes])[:, nodes[roots] != nodes]


def _find_pairs_within_distance(
    batch: pa.RecordBatch, distance: int
) -> Iterator[np.ndarray]:
    for posting_pair in zip(*batch.columns):
        left, right = (
            members.values.to_numpy().view(np.uint64) for members in posting_pair
        )
        chunk_size = _CHUNK_PAIRS // len(right) + 1
        for start in range(0, len(left), chunk_size):
            chunk = left[start : start + chunk_size]
            rows, columns = np.nonzero(
                np.bitwise_count(chunk[:, None] ^ right) <= distance
            )
            yield np.stack([chunk[rows], right[columns]]).view(np.int64)


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    edges, num_edges = [], 0
    for pairs in (
        pairs
        for batch in batches
        for pairs in _find_pairs_within_distance(batch, distance)
    ):
        if pairs.size:
            edges.append(pairs)
            num_edges += pairs.shape[1]
        if num_edges > 2 * _CHUNK_PAIRS:
            forest = _spanning_forest(np.hstack(edges))
            edges, num_edges = [forest], forest.shape[1]
            if num_edges > _CHUNK_PAIRS:
                yield pa.record_batch(list(edges.pop()), ["left", "right"])
                num_edges = 0
    if edges:
        yield pa.record_batch(
            list(_spanning_forest(np.hstack(edges))), ["left", "right"]
        )


@materialized
def group_fingerprints(
    prints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    posting_size: int = POSTING_SIZE,
) -> DataFrame:
    """Label each `fingerprint` that matches a different one with a member of its `component`."""
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"The distance must be between 0 and {_BITS - 1} bits.")
    num_segments = max_distance // 2 + 1
    segments = list(
        pairwise(_BITS * i // num_segments for i in range(num_segments + 1))
    )
    distinct_fingerprints = materialize(prints.select("fingerprint").distinct())
    postings = materialize(
        _build_postings(distinct_fingerprints, segments, posting_size)
    )
    edges = _candidate_posting_pairs(postings, segments, max_distance).mapInArrow(
        partial(_verify_candidate_pairs, distance=max_distance),
        "left bigint, right bigint",
    )
    labels = connected_components(edges.selectExpr("string(left)", "string(right)"))
    return labels.selectExpr(
        "bigint(node) AS fingerprint", "bigint(component) AS component"
    )


@materialized
def _find_clusters(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each `doc` with its row count (`rows`), `fingerprint` and `component_id`.

    `leads` flags the representative document of each cluster.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(document_key(), "doc_id", fingerprint_col)
        .groupBy("doc", "fingerprint")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("rows"))
    )
    labels = group_fingerprints(fingerprints, max_distance)
    members = materialize(
        broadcast_or_salted_join(
            fingerprints, labels, ["fingerprint"], "left", spread_by=["doc"]
        ).withColumn("component", coalesce("component", "fingerprint"))
    )
    clusters = members.groupBy("component").agg(
        F.min(struct("doc", "doc_id")).alias("leader"), count("*").alias("size")
    )
    clusters = materialize(clusters.filter("size > 1").drop("size"))
    representative = coalesce("leader", struct("doc", "doc_id"))
    joined = broadcast_or_salted_join(
        members, clusters, ["component"], "left", spread_by=["doc"]
    )
    return joined.select(
        "doc",
        "rows",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        (representative["doc"] == col("doc")).alias("leads"),
    )


def with_near_duplicate_clusters(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add each document's `fingerprint` and `component_id`, the smallest id in its cluster.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Texts
    with no words, including nulls, have fingerprint zero and are clustered like any other.
    `component_id` is null only if every id in the cluster is null. See `tenderlake.llm` for other
    edge cases.
    """
    clusters = _find_clusters(docs, shingle_words, max_distance)
    return annotate(docs, clusters.select("doc", "fingerprint", "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per cluster, choosing the smallest id.

    See `with_near_duplicate_clusters` for how clusters are defined.
    """
    clusters = _find_clusters(docs, shingle_words, max_distance)
    return exclude_and_deduplicate(
        docs, clusters.filter("NOT leads"), clusters.filter("leads AND rows > 1")
    )
