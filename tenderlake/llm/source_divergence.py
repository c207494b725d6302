"""Term distribution divergence between the sources of each language, in exact integer arithmetic.

Terms are sequences of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's
vocabulary is the V terms that meet a minimum document frequency. A *group* is one source in one
language. If a vocabulary term occurs `count` times among a group's N tokens, its smoothed
probability, in parts per billion, is

    p = 1 + floor(10^9 * (count + 2) / (N + 2 * V))

and likewise for the whole language. The divergence of p and q is floor((p - q)^2 / (p + q)).

Texts are scanned once, with map-side aggregation. A term *dominates* another in its group if its
group count is at least as high, its language count is at most as high, and it sorts first in UTF-8
byte order. It then ranks higher regardless of the totals. Only the k-skyband, the terms dominated
by fewer than k others, can be in a group's top k, so each partition emits only its local skyband.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from tenderlake.llm.documents import materialized
from tenderlake.llm.word_arrays import (
    ASCII_LOWER,
    Words,
    is_run_start,
    run_starts,
    text_chunk_slices,
)
from tenderlake.operators.skew import broadcast_or_salted_join
from tenderlake.sources.folders import materialize

MIN_DOCUMENTS = 10
TOP_TERMS = 10

# Sources are compared in dense tiles of about TILE_TERMS terms by 2 * TILE_SOURCES sources.
TILE_TERMS, TILE_SOURCES = 8_192, 128

_GROUP_KEY = ["lang", "source"]
_SCALE, _SMOOTHING = 1_000_000_000, 2
_TERM_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in ASCII_LOWER
)

_CHUNK_BYTES = 4 * 1024 * 1024
_MAX_BUFFERED_COUNTS = 500_000
_COUNTS_PER_BATCH = 100_000
_CHUNK_TERMS = 256
_SKYBANDS_PER_MERGE = 64


def _group_ids(batch: pa.RecordBatch) -> np.ndarray:
    """Return a zero-based group id for each row, with consecutive ids within each language."""
    lang, source = (
        batch[name].dictionary_encode().indices.to_numpy() for name in _GROUP_KEY
    )
    return np.unique(lang.astype(np.int64) << 32 | source, return_inverse=True)[1]


def _count_batch_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Compute term frequency and document frequency per group and term for one batch."""
    docs = docs.take(np.argsort(_group_ids(docs)))
    words = Words.of(docs["text"], _TERM_TRANSLATION_TABLE)
    group_ids = _group_ids(docs)
    occurrences = np.sort(words.ids.astype(np.int64) << 32 | words.owners)
    pair_starts = run_starts(occurrences)
    term_ids = occurrences[pair_starts] >> 32
    doc_indices = occurrences[pair_starts] & 0xFFFFFFFF
    cell_starts = np.flatnonzero(
        is_run_start(term_ids) | is_run_start(group_ids[doc_indices])
    )
    counts = {
        "term": words.vocabulary.take(term_ids[cell_starts]).cast(pa.binary()),
        "count": np.diff(pair_starts[cell_starts], append=len(occurrences)),
        "documents": np.diff(cell_starts, append=len(pair_starts)),
    }
    return pa.record_batch(
        {name: docs[name].take(doc_indices[cell_starts]) for name in _GROUP_KEY}
        | counts
    )


def _sum_counts(counts: list[pa.RecordBatch]) -> pa.Table:
    grouped = pa.Table.from_batches(counts).group_by(
        [*_GROUP_KEY, "term"], use_threads=False
    )
    sums = grouped.aggregate([("count", "sum"), ("documents", "sum")])
    return sums.rename_columns({"count_sum": "count", "documents_sum": "documents"})


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch], most_held: int = _MAX_BUFFERED_COUNTS
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's term counts, flushing rarer terms when the buffer is full.

    Frequent terms stay buffered until the end, so each shuffles only one row per task and group.
    """
    buffer = []
    for batch in batches:
        for chunk_slice in text_chunk_slices(batch["text"], _CHUNK_BYTES):
            if sum(map(len, buffer)) > most_held:
                sums = _sum_counts(buffer).sort_by([("documents", "descending")])
                buffer = sums[: most_held // 2].to_batches()
                yield from sums[most_held // 2 :].to_batches(_COUNTS_PER_BATCH)
            buffer.append(_count_batch_terms(batch[chunk_slice]))
    if buffer:
        yield from _sum_counts(buffer).to_batches(_COUNTS_PER_BATCH)


@dataclass(frozen=True)
class TermCounts:
    """Term statistics shared by `source_distances` and `distinctive_terms`.

    `cells` holds `count` and `lang_count` for each vocabulary `term` in a group. `groups` holds
    each group's `total`, plus its language's `lang_total` and number of `terms` and `sources`.
    """

    cells: DataFrame
    groups: DataFrame


def count_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> TermCounts:
    """Count terms found in at least `min_documents` documents of a language, in one shuffle."""
    lang, source, text = (
        coalesce(name, lit("")).alias(name) for name in (*_GROUP_KEY, "text")
    )
    partial_counts = docs.select(
        lang, source, text.cast("binary").alias("text")
    ).mapInArrow(
        _count_partition_terms,
        "lang string, source string, term binary, count bigint, documents bigint",
    )
    term_window = Window.partitionBy("lang", "term")
    cells = materialize(
        partial_counts.repartition("lang", "term")
        .withColumn("lang_documents", F.sum("documents").over(term_window))
        .filter(col("lang_documents") >= min_documents)
        .groupBy("lang", "term", "source")
        .agg(F.sum("count").alias("count"))
        .withColumn("lang_count", F.sum("count").over(term_window))
        .withColumn("leads", col("source") == F.min("source").over(term_window))
    )
    groups = materialize(
        cells.unionByName(docs.select(lang, source), allowMissingColumns=True)
        .groupBy(_GROUP_KEY)
        .agg(zeroifnull(F.sum("count")).alias("total"), count_if("leads").alias("led"))
    )
    lang_stats = groups.groupBy("lang").agg(
        F.sum("total").alias("lang_total"),
        F.sum("led").alias("terms"),
        count("*").alias("sources"),
    )
    group_stats = broadcast_or_salted_join(
        groups.drop("led"), lang_stats, ["lang"], spread_by=["source"]
    )
    return TermCounts(cells.drop("leads"), materialize(group_stats))


def _smoothed_share(count_expr: str, total_expr: str) -> Column:
    numerator = f"(CAST({count_expr} AS DECIMAL(20)) + {_SMOOTHING}) * {_SCALE}"
    return expr(f"1 + {numerator} DIV greatest({total_expr} + {_SMOOTHING} * terms, 1)")


def _rank_within_groups(scores: DataFrame) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(_GROUP_KEY).orderBy(desc("value"), "item")
    )
    return scores.select(*_GROUP_KEY, "item", "value", rank.alias("rank"))


def _dominators(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return a mask of which `others` dominate each point on (language count, UTF-8 sort rank)."""
    return (others[:, 0] <= points[:, :1]) & (others[:, 1] < points[:, 1:])


def _group_skyband(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield one group's skyband. Input must be sorted so that dominating terms come first.

    The sort order leaves two criteria to compare. The only state needed is the *frontier*: the
    earlier terms dominated by fewer than `depth` others on those two criteria.
    """
    frontier_batches = []
    for batch in batches:
        terms = pa.concat_batches([*frontier_batches, batch])
        term_ranks = pc.rank(terms["term"]).to_numpy().astype(np.int64)
        points = np.column_stack([terms["lang_count"].to_numpy(), term_ranks])
        frontier = np.arange(len(terms) - len(batch))
        skyband_indices = []
        for start in range(len(frontier), len(terms), _CHUNK_TERMS):
            num_dominators = _dominators(
                points[start : start + _CHUNK_TERMS], points[frontier]
            ).sum(axis=1)
            candidates = np.flatnonzero(num_dominators < depth)
            num_chunk_dominators = np.tril(
                _dominators(points[start + candidates], points[start + candidates])
            ).sum(axis=1)
            skyband_indices.append(
                start
                + candidates[num_dominators[candidates] + num_chunk_dominators < depth]
            )
            frontier = np.append(frontier, skyband_indices[-1])
            frontier = frontier[
                _dominators(points[frontier], points[frontier]).sum(axis=1) < depth
            ]
        frontier_batches = [terms.take(frontier)]
        yield terms.take(np.concatenate(skyband_indices))


def _skybands(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    keyed_slices = (
        ([batch[name][start] for name in _GROUP_KEY], batch[start:end])
        for batch in batches
        for start, end in pairwise(
            [*run_starts(_group_ids(batch)).tolist(), len(batch)]
        )
    )
    for _, group_slices in groupby(keyed_slices, itemgetter(0)):
        yield from _group_skyband(map(itemgetter(1), group_slices), depth)


def skyband(cells: DataFrame, depth: int) -> DataFrame:
    """Keep the cells dominated by fewer than `depth` others in the same group and partition."""
    sorted_cells = cells.sortWithinPartitions(
        *_GROUP_KEY, desc("count"), "lang_count", "term"
    )
    return sorted_cells.mapInArrow(partial(_skybands, depth=depth), cells.schema)


def distinctive_terms(counts: TermCounts, top: int = TOP_TERMS) -> DataFrame:
    """Return each group's `top` observed terms that are overrepresented against its language."""
    if top < 1:
        raise ValueError("At least one term must be asked for.")
    num_salts = math.ceil(len(counts.cells.inputFiles()) / _SKYBANDS_PER_MERGE) or 1
    local_skybands = skyband(counts.cells, top).repartition(
        *_GROUP_KEY, pmod(xxhash64("term"), num_salts)
    )
    merged = materialize(skyband(local_skybands, top))
    scores = (
        broadcast_or_salted_join(merged, counts.groups, _GROUP_KEY, spread_by=["term"])
        .withColumns(
            {
                "p": _smoothed_share("count", "total"),
                "q": _smoothed_share("lang_count", "lang_total"),
            }
        )
        .filter("p > q")
        .selectExpr(
            *_GROUP_KEY,
            "string(term) AS item",
            "(p - q) * (p - q) DIV (p + q) AS value",
        )
    )
    return _rank_within_groups(scores).filter(col("rank") <= top)


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare_tile(cells: pa.Table, groups: pa.Table) -> pa.Table:
    """Compute one tile's contribution to the pairwise distances between its sources.

    Every term absent from both sources contributes the same amount. Apply that baseline to all
    terms, then correct it for observed ones, so cost scales with nonzero cells, not the vocabulary.
    """
    unseen_probs = groups["unused"].to_numpy()
    block = groups["block"].to_numpy()
    terms = cells["term"].combine_chunks().dictionary_encode()
    source_indices = pc.index_in(cells["source"], groups["source"]).to_numpy()
    probs = np.zeros((len(terms.dictionary), len(groups)), np.int64)
    probs[terms.indices.to_numpy(), source_indices] = cells["p"].to_numpy()

    baseline = _triangular_discrimination(unseen_probs[:, None], unseen_probs)
    doubled_corrections = np.zeros_like(baseline)
    for source in range(len(groups)):
        observed = probs[probs[:, source] > 0]
        actual = _triangular_discrimination(
            observed[:, [source]], np.where(observed, observed, unseen_probs)
        )
        doubled_corrections[source] = (
            (actual - baseline[source]) * np.where(observed, 1, 2)
        ).sum(axis=0)
    distances = (
        len(probs) * baseline + (doubled_corrections + doubled_corrections.T) // 2
    )

    is_pair = groups["other_block"].to_numpy()[:, None] == block
    np.fill_diagonal(is_pair, False)
    left, right = np.nonzero(is_pair)
    pairs = {"item": groups["source"].take(right), "value": distances[left, right]}
    return pa.table({name: groups[name].take(left) for name in _GROUP_KEY} | pairs)


def source_distances(
    counts: TermCounts, tile_terms: int = TILE_TERMS, tile_sources: int = TILE_SOURCES
) -> DataFrame:
    """For each group, rank its language's other sources by divergence over the full vocabulary."""

    def num_chunks(count_col: str, chunk_size: int) -> Column:
        return greatest(ceil(col(count_col) / chunk_size), lit(1))

    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def group_by_tile(df: DataFrame, *columns: Column | str) -> GroupedData:
        blocks = least("block", "other_block"), greatest("block", "other_block")
        tile = struct("lang", "band", *blocks).alias("tile")
        replicated = df.withColumn("other_block", explode_range("blocks"))
        return replicated.select(tile, "source", *columns).groupBy("tile")

    groups = counts.groups.withColumns(
        {
            "bands": num_chunks("terms", tile_terms),
            "blocks": num_chunks("sources", tile_sources),
        }
    ).withColumn("block", pmod(xxhash64("source"), "blocks"))
    cells = broadcast_or_salted_join(
        counts.cells, groups, _GROUP_KEY, spread_by=["term"]
    )
    cells = cells.withColumn("band", pmod(xxhash64("term"), "bands"))
    group_bands = materialize(groups.withColumn("band", explode_range("bands")))
    group_bands = group_bands.withColumn("unused", _smoothed_share("0", "total"))
    tile_distances = (
        group_by_tile(cells, "term", _smoothed_share("count", "total").alias("p"))
        .cogroup(group_by_tile(group_bands, "lang", "block", "other_block", "unused"))
        .applyInArrow(
            _compare_tile, "lang string, source string, item string, value bigint"
        )
    )
    return _rank_within_groups(
        tile_distances.groupBy(*_GROUP_KEY, "item").agg(F.sum("value").alias("value"))
    )


@materialized
def audit_sources(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS
) -> DataFrame:
    """Report source distances and distinctive terms for documents with `text`, `lang` and `source`.

    Each row has a ranked `item` and `value`. `part` is 'pair' for `source_distances` and 'term' for
    `distinctive_terms`. Ranks start at 1 within each group and part, ordered by descending value,
    with ties broken by item in UTF-8 byte order.

    A null text, language or source is treated as ''. Every row counts as a document, including
    duplicates, and texts are never truncated. Groups with no terms are still compared, and all
    distances are 0 in a language with an empty vocabulary. Empty input returns no rows, and other
    columns are ignored.
    """
    counts = count_terms(docs, min_documents)
    pairs = source_distances(counts).withColumn("part", lit("pair"))
    terms = distinctive_terms(counts, top).withColumn("part", lit("term"))
    return pairs.union(terms).select(*_GROUP_KEY, "part", "item", "value", "rank")
