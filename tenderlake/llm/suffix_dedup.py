"""Exact substring deduplication using a depth-limited radix sort of suffixes.

A window is the first `threshold` bytes of a suffix. Suffixes are MSD radix sorted to that depth
only, so the groups that still compare equal are exactly the duplicate windows.

The sort needs equal windows in the same task, without shuffling each window separately. Windows
are therefore bucketed by their *anchor*, or minimizer: the fixed-length substring with the smallest
hash in the window. Equal windows have equal anchors, and adjacent windows usually share an anchor,
so they are shuffled together as one *run* of text.

1. Discard anchors that occur only once in the corpus. This rules out most text while shuffling
   only anchor hashes.
2. Extract the remaining runs from the text, and deduplicate them with an occurrence count.
3. Split oversized buckets using longer anchors. This terminates because a bucket holds a single
   run once the anchor covers the whole window.
4. Sort each bucket's suffixes by their bytes. Hashes are used only for bucketing, so a collision
   can add work but never changes the result.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    floor,
    inline,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from tenderlake.llm.documents import KEY_TYPE, annotate, keyed_texts, materialized
from tenderlake.llm.expressions import span_gaps, let, merge_spans, spans_or_empty, span
from tenderlake.llm.word_arrays import Words, text_chunk_slices
from tenderlake.operators.bloom import build_filter, probe_filter
from tenderlake.operators.skew import (
    broadcast_if_small,
    broadcast_or_salted_join,
    fits_broadcast,
)
from tenderlake.sources.folders import materialize

THRESHOLD_BYTES = 400
THRESHOLD_WORDS = 51

# Maximum number of distinct runs per sort bucket.
MAX_BUCKET_RUNS = 1_000

# Tasks hash and sort about this many windows at a time.
_CHUNK_WINDOWS = 65_536

_CHUNK_TEXT_BYTES = 2 * 1024 * 1024

# A Bloom filter of this size holds 32 million shared anchors before its false positive rate rises.
_MAX_FILTER_BYTES = 64 * 1024 * 1024

_DIGIT_BYTES, _TOKEN_BYTES = 8, 4
_HASH_BASE = 0x9E3779B97F4A7C15

# `start` and `end` are window offsets. `copies` counts occurrences; `doc` contains one of them.
_RUNS_SCHEMA = f"doc {KEY_TYPE}, copies long, anchor long, start long, end long"


def _split_into_runs(
    data: np.ndarray, threshold: int, reach: int
) -> tuple[np.ndarray, ...]:
    """Return each run's anchor hash and window range, given `reach` substrings per window."""
    hashes = data.astype(np.uint64)
    length = 1
    anchor_length = threshold - reach + 1
    while step := min(length, anchor_length - length):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_BASE, length, 2**64)) + hashes[step:]
        )
        length += step
    min_hashes, length = hashes, 1
    while step := min(length, reach - length):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        length += step
    # A run ends when a smaller hash enters the window or the current anchor leaves it.
    is_run_end = (min_hashes[1:] != min_hashes[:-1]) | (
        hashes[: len(min_hashes) - 1] == min_hashes[:-1]
    )
    bounds = np.concatenate([[0], np.flatnonzero(is_run_end) + 1, [len(min_hashes)]])
    return min_hashes[bounds[:-1]].view(np.int64), bounds[:-1], bounds[1:]


def _iter_runs(texts: pa.Array, threshold: int, reach: int) -> Iterator[np.ndarray]:
    """Yield the row index, anchor, start and end of every run, in chunks of bounded size."""
    buffer, num_runs = [], 0
    for row, text in enumerate(texts):
        data = np.frombuffer(text.as_buffer(), np.uint8)
        for offset in range(0, len(data) - threshold + 1, _CHUNK_WINDOWS):
            chunk = data[offset : offset + _CHUNK_WINDOWS + threshold - 1]
            anchors, starts, ends = _split_into_runs(chunk, threshold, reach)
            buffer.append(
                (np.full(len(anchors), row), anchors, starts + offset, ends + offset)
            )
            num_runs += len(anchors)
            if num_runs * threshold >= _CHUNK_WINDOWS * 64:
                yield np.hstack(buffer)
                buffer, num_runs = [], 0
    if buffer:
        yield np.hstack(buffer)


def _anchor_batches(
    batches: Iterator[pa.RecordBatch], threshold: int, reach: int, with_text: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, offsets = batch["text"], batch["start"].to_numpy()
        for rows, anchors, starts, ends in _iter_runs(texts, threshold, reach):
            runs = {name: batch[name].take(rows) for name in ("doc", "copies")}
            runs.update(
                anchor=anchors, start=starts + offsets[rows], end=ends + offsets[rows]
            )
            if with_text:
                text_views = {
                    row: memoryview(texts[row].as_buffer())
                    for row in set(rows.tolist())
                }
                byte_spans = zip(
                    rows.tolist(), starts.tolist(), (ends + threshold - 1).tolist()
                )
                runs["text"] = [
                    bytes(text_views[row][start:end]) for row, start, end in byte_spans
                ]
            yield pa.record_batch(runs)


def _build_anchored_runs(
    texts: DataFrame, threshold: int, reach: int, with_text: bool = True
) -> DataFrame:
    """Split rows of `doc`, `copies`, `text` and `start` (its offset in the document) into runs."""
    extract_runs = partial(
        _anchor_batches, threshold=threshold, reach=reach, with_text=with_text
    )
    schema = f"{_RUNS_SCHEMA}, text binary" if with_text else _RUNS_SCHEMA
    return texts.select("doc", "copies", "start", "text").mapInArrow(
        extract_runs, schema
    )


def find_repeated_suffixes(text: bytes, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffixes that share their first `depth` bytes with another, in sorted order.

    Each pass reads the next digit of every suffix, sorts the groups whose digits differ, and
    drops singleton groups.
    """
    padded = text + bytes(_DIGIT_BYTES)
    digit_at = np.ndarray(len(text), ">u8", padded, strides=1).astype(np.uint64)
    order = suffixes.copy()
    is_group_start = np.arange(len(order)) == 0
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = digit_at[offset:][order]
        if offset + _DIGIT_BYTES > depth:
            digits >>= np.uint64(8 * (offset + _DIGIT_BYTES - depth))
        mismatches = np.flatnonzero((digits[1:] != digits[:-1]) & ~is_group_start[1:])
        if len(mismatches):
            group_ids = np.cumsum(is_group_start)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[mismatches]] = True
            indices = np.flatnonzero(needs_sort[group_ids])
            sorted_indices = indices[np.lexsort((digits[indices], group_ids[indices]))]
            order[indices], digits[indices] = (
                order[sorted_indices],
                digits[sorted_indices],
            )
            is_group_start[1:] |= digits[1:] != digits[:-1]
        is_singleton = is_group_start & np.roll(is_group_start, -1)
        if is_singleton.any():
            order = order[~is_singleton]
            is_group_start = is_group_start[~is_singleton]
    return order


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch runs already sorted by anchor into small tables, without splitting any bucket."""
    pending = []
    for batch in batches:
        runs = pa.Table.from_batches([*pending, batch])
        anchors = runs["anchor"].to_numpy()
        cumulative_windows = np.cumsum(
            runs["end"].to_numpy() - runs["start"].to_numpy()
        )
        bucket_ends = np.flatnonzero(anchors[1:] != anchors[:-1])
        is_full = (
            np.diff(cumulative_windows[bucket_ends] // _CHUNK_WINDOWS, prepend=0) > 0
        )
        start = 0
        for end in bucket_ends[is_full] + 1:
            yield runs[start:end]
            start = end
        pending = runs[start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], threshold: int
) -> Iterator[pa.RecordBatch]:
    """Sort each bucket's suffixes and yield the spans of windows that occur only once."""
    for runs in _rebatch_by_bucket(batches):
        starts = runs["start"].to_numpy()
        window_counts = runs["end"].to_numpy() - starts
        run_ids = np.repeat(np.arange(len(runs)), window_counts)
        suffixes = np.arange(len(run_ids)) + run_ids * (threshold - 1)
        text = b"".join(runs["text"].to_pylist())
        is_repeated = np.zeros(len(text), bool)
        is_repeated[find_repeated_suffixes(text, suffixes, threshold)] = True

        has_duplicates = runs["copies"].to_numpy() > 1
        # Label duplicates -1. Consecutive windows labeled with the same run id form a unique span.
        labels = np.where(is_repeated[suffixes] | has_duplicates[run_ids], -1, run_ids)
        bounds = np.flatnonzero(np.diff(labels, prepend=-1, append=-1))
        is_unique = labels[bounds[:-1]] >= 0
        span_starts = bounds[:-1][is_unique]
        span_ends = bounds[1:][is_unique]
        offsets = (starts - (np.cumsum(window_counts) - window_counts))[
            run_ids[span_starts]
        ]
        docs = runs["doc"].combine_chunks().take(run_ids[span_starts])
        yield pa.record_batch(
            {"doc": docs, "start": span_starts + offsets, "end": span_ends + offsets}
        )


def _minimizer_window_sizes(threshold: int) -> Iterator[int]:
    """Yield the number of candidate anchors per window at each bucketing level, down to one."""
    window_size = threshold * 5 // 8
    while window_size > 1:
        yield window_size
        window_size //= 8
    yield 1


def _prefilter_runs(runs: DataFrame, shared: DataFrame) -> DataFrame:
    """Bloom-filter runs by shared anchor without shuffling them. Some false positives remain."""
    shards = broadcast(materialize(build_filter(shared, "anchor", _MAX_FILTER_BYTES)))
    probed = probe_filter(runs, "anchor", shards, "may_be_shared")
    return materialize(probed.filter("may_be_shared").select(runs.columns))


@materialized
def _find_candidate_windows(texts: DataFrame, threshold: int) -> DataFrame:
    """Return the `spans` of windows with a non-unique anchor, for each `doc` that has any."""
    runs = materialize(
        _build_anchored_runs(
            texts, threshold, next(_minimizer_window_sizes(threshold)), with_text=False
        )
    )
    shared = materialize(
        runs.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    if not fits_broadcast(shared):
        runs = _prefilter_runs(runs, shared)
    return (
        broadcast_or_salted_join(
            runs, shared, ["anchor"], "left_semi", spread_by=["doc", "start"]
        )
        .groupBy("doc")
        .agg(merge_spans(collect_set(span(col("start"), col("end")))).alias("spans"))
    )


def _split_into_bounded_buckets(
    texts: DataFrame, threshold: int, max_runs: int
) -> Iterator[DataFrame]:
    """Yield deduplicated runs, splitting buckets until each anchor has at most `max_runs`."""
    location = struct("doc", "start", "end")
    for reach in _minimizer_window_sizes(threshold):
        runs = materialize(
            _build_anchored_runs(texts, threshold, reach)
            .groupBy("anchor", "text")
            .agg(F.sum("copies").alias("copies"), F.min(location).alias("place"))
            .select("anchor", "text", "copies", "place.*")
        )
        hot_anchors = materialize(
            runs.groupBy("anchor").count().filter(col("count") > max_runs)
        )
        if hot_anchors.isEmpty():
            yield runs
            return
        flagged_runs = broadcast_or_salted_join(
            runs, hot_anchors, ["anchor"], "left", spread_by=["doc", "start"]
        )
        yield flagged_runs.filter("count IS NULL").drop("count")
        texts = flagged_runs.filter("count IS NOT NULL")


@materialized
def _find_duplicate_spans(texts: DataFrame, threshold: int, max_runs: int) -> DataFrame:
    """Return the `spans` of `text` covered by duplicate windows, for each candidate `doc`.

    The sort emits the unique windows, and the remaining candidates are the duplicates. This
    avoids joining results back to every occurrence of a frequent passage.
    """
    if threshold < 1 or max_runs < 1:
        raise ValueError("The threshold and the size of a bucket must be positive.")
    texts = texts.withColumns(
        {"text": col("text").cast("binary"), "copies": expr("1L")}
    )
    candidates = _find_candidate_windows(texts.withColumn("start", lit(0)), threshold)

    def extract_passage(windows: Column) -> Column:
        start = windows["start"]
        length = windows["end"] - windows["start"] + threshold - 1
        return struct(
            start.alias("start"), substring("text", start + 1, length).alias("text")
        )

    passages = texts.join(broadcast_if_small(candidates), "doc").select(
        "doc", "copies", inline(transform("spans", extract_passage))
    )
    unique_spans = (
        reduce(
            DataFrame.unionByName,
            _split_into_bounded_buckets(passages, threshold, max_runs),
        )
        # Skip buckets in which every run is duplicated, since they contain no unique windows.
        .withColumn("fewest", F.min("copies").over(Window.partitionBy("anchor")))
        .filter("fewest = 1")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_sort_buckets, threshold=threshold),
            f"doc {KEY_TYPE}, start long, end long",
        )
    )

    # Duplicate spans start where a candidate span starts or a unique span ends, and vice versa.
    bounds = candidates.select("doc", inline("spans")).union(
        unique_spans.select("doc", "end", "start")
    )
    starts, ends = (sort_array(collect_list(name)) for name in ("start", "end"))
    duplicates = F.filter(zip_with(starts, ends, span), lambda s: s["start"] < s["end"])
    byte_spans = transform(
        duplicates, lambda s: span(s["start"], s["end"] + threshold - 1)
    )
    return bounds.groupBy("doc").agg(merge_spans(byte_spans).alias("spans"))


def remove_repeated_strings(
    docs: DataFrame,
    threshold: int = THRESHOLD_BYTES,
    max_bucket_runs: int = MAX_BUCKET_RUNS,
) -> DataFrame:
    """Add duplicate spans as `removed_bytes`, and the remainder as `kept_bytes` and `kept_text`.

    Texts are processed as UTF-8. A byte is removed if it lies in a substring of `threshold` bytes
    that also occurs at another position, in the same or another document. Overlapping occurrences
    count, and all occurrences are removed. Matches are computed on the original input and never
    cross document boundaries. A span may split a character, which appears as U+FFFD in `kept_text`.

    Texts shorter than the threshold are unchanged, and null gives an empty result. Identical rows
    count as duplicates of each other. See `tenderlake.llm` for other edge cases.
    """

    def remove_spans(text: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            return substring(text, gap["start"] + 1, gap["end"] - gap["start"]).cast(
                "string"
            )

        # array_join requires strings, but neither it nor the casts validate the bytes.
        return array_join(
            transform(span_gaps(col("removed_bytes"), F.length(text)), extract_gap), ""
        )

    duplicates = _find_duplicate_spans(keyed_texts(docs), threshold, max_bucket_runs)
    kept_bytes = let(coalesce("text", lit("")).cast("binary"), remove_spans).cast(
        "binary"
    )
    return (
        annotate(
            docs,
            duplicates,
            lambda row: {"removed_bytes": spans_or_empty(row["spans"])},
        )
        .withColumn("kept_bytes", kept_bytes)
        .withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
    )


def _word_tokens(texts: pa.Array) -> Iterator[bytes]:
    """Encode each text as a sequence of fixed-width word hashes."""
    for chunk_slice in text_chunk_slices(texts, _CHUNK_TEXT_BYTES):
        words = Words.of(texts[chunk_slice])
        hashes = map(xxhash.xxh32_intdigest, words.vocabulary.to_pylist())
        tokens = np.fromiter(hashes, "<u4")[words.ids]
        yield from (
            tokens[start:end].tobytes() for start, end in pairwise(words.offsets)
        )


@materialized
def _find_repeated_words(docs: DataFrame, threshold: int) -> DataFrame:
    @arrow_udf("binary")
    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.array(_word_tokens(texts), pa.binary())

    def to_word_span(byte_span: Column) -> Column:
        return span(
            ceil(byte_span["start"] / _TOKEN_BYTES),
            floor(byte_span["end"] / _TOKEN_BYTES),
        )

    # Materialize the tokens so they are computed once and no task chains two Python workers.
    tokens = keyed_texts(docs).withColumn("text", tokenize(col("text").cast("binary")))
    duplicates = _find_duplicate_spans(
        materialize(tokens), threshold * _TOKEN_BYTES, MAX_BUCKET_RUNS
    )
    return duplicates.withColumn("spans", transform("spans", to_word_span))


def with_repeated_passages(
    docs: DataFrame, threshold: int = THRESHOLD_WORDS
) -> DataFrame:
    """Add `repeated_words`, the word spans covered by repeated sequences of `threshold` words.

    This runs the same suffix sort on word tokens, so it also finds passages of short words and
    passages that differ only in line wrapping. Words are split on ASCII whitespace and encoded as
    32-bit hashes. Edge cases are handled as in `remove_repeated_strings`.
    """
    duplicates = _find_repeated_words(docs, threshold)
    return annotate(
        docs, duplicates, lambda row: {"repeated_words": spans_or_empty(row["spans"])}
    )
