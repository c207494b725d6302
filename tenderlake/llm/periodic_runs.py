"""Detect and collapse consecutively repeated word sequences in a text.

A *run* is a periodic word sequence whose smallest period cannot be extended in either direction. It
ends in a *branching square*: two equal halves followed by a word that breaks the period. The
suffixes starting at the two halves have a longest common prefix (LCP) of exactly one half, so they
lie in different children of an LCP interval of that depth. For each suffix i of the smaller child,
an inverse suffix array lookup checks whether i + depth or i - depth lies in the other child. The
resulting squares are rotated left as far as possible, and those in the same run are merged.

The algorithm takes O(n log n) steps on flat arrays, without building a tree. Runs never cross
document boundaries, so texts are processed in batches within their partition, with no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    transform,
    when,
)

from tenderlake.llm.documents import unique_column_name
from tenderlake.llm.expressions import merge_spans, elements_outside_spans, span
from tenderlake.llm.word_arrays import (
    Words,
    is_run_start,
    chunk_slices,
    concat_ranges,
    text_chunk_slices,
)

MIN_WORDS = 24
MIN_REPEATS = 3

# Matches a word with its leading whitespace, or the trailing whitespace of a text.
_SPACED_WORD_PATTERN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]*"

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = (
    "runs array<struct<start: bigint, length: bigint, period: bigint>>, kept binary"
)

# Small enough for the arrays to fit in the CPU cache.
_CHUNK_BYTES = 512 * 1024
_CHUNK_STEPS = 1024 * 1024


def _suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only tied suffixes."""
    suffix_array, inverse, tied = (np.arange(len(symbols)) for _ in range(3))
    keys, width = symbols, 1
    while tied.size:
        key_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][key_order]
        is_group_start = is_run_start(keys[key_order])
        inverse[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        keys = inverse[suffix_array[tied]] << 32 | inverse[suffix_array[tied] + width]
        width *= 2
    return suffix_array, inverse


def _longest_common_extension(
    symbols: np.ndarray, left_pos: np.ndarray, right_pos: np.ndarray, direction: int
) -> np.ndarray:
    """Return the match length for each pair of positions, scanning forward (1) or backward (-1)."""
    lengths = (symbols[left_pos] == symbols[right_pos]).astype(np.int64)
    active, stride = np.flatnonzero(lengths), 1
    while active.size:
        offsets = direction * (lengths[active, None] + np.arange(stride))
        left, right = (
            symbols.take(pos[active, None] + offsets, mode="clip")
            for pos in (left_pos, right_pos)
        )
        mismatches = left != right
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch]
        stride = min(2 * stride, _CHUNK_STEPS // (len(active) + 1) + 1)
    return lengths


def _lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, inverse: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each sorted suffix with its predecessor, plus a trailing 0.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the
    pair starting at that symbol, so only the remaining pairs are compared directly.
    """
    positions = np.arange(len(symbols))
    predecessors = suffix_array[inverse - 1]
    irreducible = np.flatnonzero(symbols[positions - 1] != symbols[predecessors - 1])
    ends = positions.copy()
    ends[irreducible] = irreducible + _longest_common_extension(
        symbols, irreducible, predecessors[irreducible], 1
    )
    return np.append((np.maximum.accumulate(ends) - positions)[suffix_array], 0)


def _find_next_below(
    values: np.ndarray, starts: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Find the first index at or after each start with a value below its bound. One must exist."""
    indices = starts.copy()
    pending = np.flatnonzero(values[starts] >= bounds)
    if pending.size:
        pair_mins = np.minimum(values[::2], np.append(values, 0)[1::2])
        left = 2 * _find_next_below(
            pair_mins, (starts[pending] + 1) >> 1, bounds[pending]
        )
        indices[pending] = left + (values[left] >= bounds[pending])
    return indices


def _branching_squares(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield all branching squares as two-row arrays of end positions and periods."""
    suffix_array, inverse = _suffix_array(symbols)
    lcp = _lcp_array(symbols, suffix_array, inverse)
    num_symbols = len(symbols)
    # Each split divides an LCP interval of its depth, separating one child from all later ones.
    splits = np.flatnonzero(lcp)
    low = num_symbols - _find_next_below(
        lcp[::-1], num_symbols - splits + 1, lcp[splits] + 1
    )
    high = _find_next_below(lcp, splits + 1, lcp[splits])
    left_is_smaller = splits - low <= high - splits
    sizes = np.minimum(splits - low, high - splits)
    smaller_starts = np.where(left_is_smaller, low, splits)
    larger_bounds = np.where(left_is_smaller, [splits, high], [low, splits])

    for chunk in chunk_slices(sizes, _CHUNK_STEPS):
        suffixes = suffix_array[concat_ranges(smaller_starts[chunk], sizes[chunk])]
        depth = np.repeat(lcp[splits[chunk]], sizes[chunk])
        start, end = np.repeat(larger_bounds[:, chunk], sizes[chunk], axis=1)
        for candidates in (suffixes + depth, suffixes - depth):
            ranks = inverse.take(candidates, mode="clip")
            hits = np.flatnonzero((start <= ranks) & (ranks < end))
            yield np.stack(
                [
                    np.maximum(suffixes[hits], candidates[hits]) + depth[hits],
                    depth[hits],
                ]
            )


def _find_runs(symbols: np.ndarray) -> np.ndarray:
    """Return all runs of at least two periods as a three-row array of start, length and period.

    For each end position, the shortest square is rotated left to find its run. Longer squares
    inside that run only repeat its period and are merged into it. This repeats with the shortest
    remaining square.
    """
    squares = np.hstack([np.empty((2, 0), np.int64), *_branching_squares(symbols)])
    squares = squares[:, np.lexsort(squares[::-1])]
    runs = [np.empty((3, 0), np.int64)]
    while squares.size:
        is_shortest = is_run_start(squares[0])
        end, period = squares[:, is_shortest]
        length = 2 * period + _longest_common_extension(
            symbols, end - 2 * period - 1, end - period - 1, -1
        )
        runs.append(np.stack([end - length, length, period]))
        squares = squares[:, 2 * squares[1] > length[np.cumsum(is_shortest) - 1]]
    return np.hstack(runs)


def _collapse_runs(texts: pa.Array, min_words: int, min_repeats: int) -> pa.Array:
    words = Words.of(texts)
    # Give each text its own symbol range and surround it with unique sentinels.
    boundary_ids = np.arange(len(words.offsets))
    symbols = np.insert(
        words.owners << 32 | words.ids, words.offsets, -1 - boundary_ids
    )
    runs = _find_runs(symbols)
    runs = runs[:, runs[1] >= np.maximum(min_words, min_repeats * runs[2])]
    start, length, period = runs[:, np.lexsort((runs[2], runs[0]))]
    text_index = (words.offsets + boundary_ids).searchsorted(start) - 1
    start -= text_index + 1

    start_counts, end_counts = (
        np.bincount(start + offset, minlength=len(words.ids) + 1)
        for offset in (period, length)
    )
    kept_indices = np.flatnonzero(np.cumsum(start_counts - end_counts)[:-1] == 0)
    kept_words = words.vocabulary.cast(pa.binary()).take(words.ids[kept_indices])
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(kept_indices.searchsorted(words.offsets), kept_words),
        b" ",
    )
    run_structs = pa.StructArray.from_arrays(
        [start - words.offsets[text_index], length, period], _RUN_FIELDS
    )
    runs_per_text = pa.ListArray.from_arrays(
        text_index.searchsorted(boundary_ids), run_structs
    )
    return pa.StructArray.from_arrays([runs_per_text, collapsed], ["runs", "kept"])


def _periodic_runs_column(min_words: int, min_repeats: int) -> Column:
    """Build a struct column with each text's `runs` and its collapsed text, `kept`."""
    if min_repeats < 2:
        raise ValueError("A run needs at least two periods.")

    @arrow_udf(_RESULT_SCHEMA)
    def find_runs(texts: pa.Array) -> pa.Array:
        chunks = text_chunk_slices(texts, _CHUNK_BYTES)
        return pa.concat_arrays(
            [_collapse_runs(texts[chunk], min_words, min_repeats) for chunk in chunks]
        )

    # Reference `text` twice so Spark does not inline a computed text expression into the UDF call,
    # where it would fail on the expression's lambdas.
    return find_runs(when(octet_length("text") > 0, col("text").cast("binary")))


def with_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add each text's `runs` and a `collapsed_text` that keeps only the first period of each run.

    Words are delimited by ASCII whitespace, compared exactly and indexed from 0. A run must have at
    least `min_words` words and `min_repeats` full periods. `runs` lists each run's `start`,
    `length` and `period`, sorted by start and then period. Runs may overlap, and a word is removed
    if it is a repeat in any of them. The remaining words are joined with single spaces.

    Null or blank text has no runs and collapses to ''. Texts of any length are searched in full,
    using memory proportional to their word count. Rows are processed independently, so ids and
    duplicate rows have no effect. See `tenderlake.llm` for other edge cases.
    """
    temp_col = unique_column_name(docs, "found")
    result = col(temp_col)
    return (
        docs.withColumn(temp_col, _periodic_runs_column(min_words, min_repeats))
        .withColumns(
            {"runs": result["runs"], "collapsed_text": result["kept"].cast("string")}
        )
        .drop(temp_col)
    )


def remove_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add `removed_words`, the spans `with_periodic_runs` removes, and the remaining `kept_text`.

    Unlike `collapsed_text`, this preserves line breaks and indentation, so use it for training.
    Each word is removed with its leading whitespace. Text without runs, including null, is unchanged.
    """

    def to_repeat_span(run: Column) -> Column:
        return span(run["start"] + run["period"], run["start"] + run["length"])

    temp_col = unique_column_name(docs, "found")
    words = regexp_extract_all("text", lit(_SPACED_WORD_PATTERN), 0)
    cleaned_text = array_join(elements_outside_spans(words, col("removed_words")), "")
    kept_text = when(size("removed_words") > 0, cleaned_text).otherwise(col("text"))
    return (
        docs.withColumn(temp_col, _periodic_runs_column(min_words, min_repeats))
        .withColumn(
            "removed_words",
            merge_spans(transform(col(temp_col)["runs"], to_repeat_span)),
        )
        .withColumn("kept_text", kept_text)
        .drop(temp_col)
    )
