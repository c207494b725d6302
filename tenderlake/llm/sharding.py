"""Split a corpus into shards of near-equal size by histogram sort, using only built-in functions.

Rows are ordered by a 128-bit key: a hash of the text followed by a hash of the id. This gives a
reproducible pseudo-random order in which identical texts are adjacent. Exact byte counts below
candidate boundaries are computed from a table of keys and sizes, and the histogram is refined
around each target cut until it is within tolerance. The full rows are then shuffled only once.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    get,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from tenderlake.llm.documents import unique_column_name
from tenderlake.llm.expressions import let
from tenderlake.sources.folders import materialize, scratch_scope

# Bytes counted per row in addition to its text.
ROW_OVERHEAD_BYTES = 16

# Approximate limit on bytes sorted per task. Larger shards are sorted and written in several
# partitions.
PARTITION_BYTES = 1024**3

_HASH_BITS = 64
_PROBES = 32


@dataclass(frozen=True)
class _HistogramBin:
    """Statistics for the rows between two adjacent boundaries."""

    lowest: int
    highest: int
    rows: int
    size: int
    rows_below: int
    size_below: int

    def probes(self, num_probes: int) -> set[int]:
        """Return evenly spaced boundaries that split the bin, unless all its keys are equal.

        If the bin holds several distinct texts, no boundary separates rows with the same text.
        """
        width = self.highest - self.lowest
        shift = 0 if self.has_one_text else _HASH_BITS
        steps = range(1, num_probes + 1)
        return {
            (self.lowest + width * step // num_probes) >> shift << shift
            for step in steps
        }

    def lanes(self, piece_bytes: int) -> int:
        """Return the number of partitions needed for the bin's rows."""
        return max(min(math.ceil(self.size / piece_bytes), self.rows), 1)

    @property
    def has_one_text(self) -> bool:
        return self.lowest >> _HASH_BITS == self.highest >> _HASH_BITS


def row_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 for null) plus the per-row overhead."""
    return zeroifnull(octet_length("text")).cast("bigint") + ROW_OVERHEAD_BYTES


def _sort_key() -> Column:
    """Build the sort key as a fixed-width hex string, which preserves numeric order."""
    return concat(
        *(lpad(F.hex(xxhash64(name)), 16, "0") for name in ("text", "doc_id"))
    )


def _array_literal(values: Sequence[object], element_type: str) -> Column:
    """Build a constant array from one string, so thousands of values do not slow the planner."""
    return F.split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def _floor_index(
    value: Column, sorted_values: Sequence[object], element_type: str
) -> Column:
    """Binary search `sorted_values` for the index of the last element that is at most `value`."""
    bounds = _array_literal(sorted_values, element_type)
    steps = lit(
        [2**power for power in reversed(range(len(sorted_values).bit_length()))]
    )

    def search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(get(bounds, index + step) <= target, index + step).otherwise(
                index
            )

        return aggregate(steps, lit(0), advance)

    return let(value, search)


def _key_range(key: Column, boundaries: Sequence[int]) -> Column:
    return _floor_index(key, [f"{boundary:032X}" for boundary in boundaries], "string")


def _histogram(sizes: DataFrame, boundaries: set[int]) -> list[_HistogramBin]:
    """Return the non-empty histogram bins in key order."""
    bin_stats = sizes.groupBy(_key_range(col("key"), sorted(boundaries))).agg(
        F.min("key"), F.max("key"), count("*"), F.sum("size")
    )
    bins, rows_below, size_below = [], 0, 0
    for _, min_key, max_key, rows, size in sorted(bin_stats.collect()):
        bins.append(
            _HistogramBin(
                int(min_key, 16), int(max_key, 16), rows, size, rows_below, size_below
            )
        )
        rows_below = rows_below + rows
        size_below = size_below + size
    return bins


def _find_cut_rank(
    bin_: _HistogramBin, target: float, tolerance_bytes: float, max_row_size: int
) -> int | None:
    """Return the row count below the cut near byte offset `target`; None if the bin is too coarse."""
    undershoot = target - bin_.size_below
    overshoot = bin_.size_below + bin_.size - target
    if min(undershoot, overshoot) <= tolerance_bytes or (
        bin_.has_one_text and bin_.size <= max_row_size
    ):
        return bin_.rows_below + (bin_.rows if overshoot < undershoot else 0)
    if bin_.lowest == bin_.highest:
        return bin_.rows_below + round(bin_.rows * undershoot / bin_.size)
    return None


def _find_splitters(
    sizes: DataFrame, num_shards: int, tolerance: float, piece_bytes: int
) -> tuple[list[int], list[_HistogramBin]]:
    """Return each shard's starting row offset and the final histogram."""
    total_size, max_row_size = sizes.agg(F.sum("size"), F.max("size")).first()
    if not total_size:
        return [0], [_HistogramBin(0, 0, 0, 0, 0, 0)]
    targets = [total_size * shard / num_shards for shard in range(num_shards)]
    tolerance_bytes = tolerance * total_size / num_shards
    num_probes = num_shards * _PROBES
    boundaries = {
        (step << _HASH_BITS) // num_probes << _HASH_BITS for step in range(num_probes)
    }
    while True:
        bins = _histogram(sizes, boundaries)
        boundaries = {bin_.lowest for bin_ in bins}
        cuts = []
        for target in targets:
            bin_ = bins[bisect_right(bins, target, key=lambda b: b.size_below) - 1]
            cuts.append(_find_cut_rank(bin_, target, tolerance_bytes, max_row_size))
            if cuts[-1] is None:
                boundaries |= bin_.probes(_PROBES)
        for bin_ in bins:
            if bin_.size > piece_bytes:
                boundaries |= bin_.probes(math.ceil(2 * bin_.size / piece_bytes))
        if len(boundaries) == len(bins):
            return cuts, bins


def _partition_starts(
    bins: Sequence[_HistogramBin], cuts: Sequence[int], piece_bytes: int
) -> list[_HistogramBin]:
    """Return the first bin of each partition. A partition ends at a shard boundary or when full."""
    starts, shard_starts = [bins[0]], set(cuts)
    for bin_ in bins[1:]:
        partition_size = bin_.size_below + bin_.size - starts[-1].size_below
        if bin_.rows_below in shard_starts or partition_size > piece_bytes:
            starts.append(bin_)
    return starts


def _assign_partitions(
    keyed: DataFrame,
    key_col: str,
    partition_col: str,
    starts: Sequence[_HistogramBin],
    piece_bytes: int,
) -> tuple[DataFrame, list[int]]:
    """Return the rows with a partition id in `partition_col`, and each partition's row offset.

    Range boundaries cannot split rows with equal keys, so a key that overflows a partition is
    salted across several. The salt could change on a task retry, so the salted rows are
    materialized before they are counted.
    """
    partitions = [
        (start, split) for start in starts for split in range(start.lanes(piece_bytes))
    ]
    assigned = keyed.withColumn(
        partition_col,
        _key_range(col(key_col), [start.lowest for start, _ in partitions]),
    )
    if len(partitions) == len(starts):
        return assigned, [start.rows_below for start in starts]

    num_splits = _array_literal(
        [start.lanes(piece_bytes) for start, _ in partitions], "int"
    )[col(partition_col)]
    salt = pmod(F.hash(monotonically_increasing_id()), num_splits)
    salted = materialize(
        assigned.filter(num_splits > 1).withColumn(
            partition_col, col(partition_col) - salt
        )
    )
    counts = Counter(dict(salted.groupBy(partition_col).count().collect()))
    row_offsets = []
    for partition_id, (start, split) in enumerate(partitions):
        row_offsets.append(
            row_offsets[-1] + counts[partition_id - 1] if split else start.rows_below
        )
    return assigned.filter(num_splits == 1).union(salted), row_offsets


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.001,
    piece_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Add each row's 0-based `shard` and its `slot`, a consecutive 0-based index within the shard.

    Measured by `row_size`, each shard boundary is off target by at most `tolerance` of a shard or
    half the largest row. Identical texts share a shard unless their total size exceeds the largest
    row and the tolerance requires splitting them. Duplicate rows each get their own slot. Some
    shards stay empty if there are fewer rows than shards, or rows larger than a shard. The result
    is independent of input partitioning. See `tenderlake.llm` for other edge cases.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    with scratch_scope():
        sizes = materialize(
            docs.select(_sort_key().alias("key"), row_size().alias("size"))
        )
        cuts, bins = _find_splitters(sizes, num_shards, tolerance, piece_bytes)
    starts = _partition_starts(bins, cuts, piece_bytes)

    key_col, partition_col, rank_col = (
        unique_column_name(docs, name) for name in ("key", "piece", "rank")
    )
    keyed = docs.withColumn(key_col, _sort_key())
    assigned, row_offsets = _assign_partitions(
        keyed, key_col, partition_col, starts, piece_bytes
    )
    local_rank = (
        row_number().over(Window.partitionBy(partition_col).orderBy(key_col)) - 1
    )
    return (
        assigned.repartitionById(len(row_offsets), partition_col)
        .withColumn(
            rank_col,
            _array_literal(row_offsets, "bigint")[col(partition_col)] + local_rank,
        )
        .withColumn("shard", _floor_index(col(rank_col), cuts, "bigint"))
        .withColumn(
            "slot", col(rank_col) - _array_literal(cuts, "bigint")[col("shard")]
        )
        .drop(key_col, partition_col, rank_col)
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory, as Parquet files under `shard=N`.

    Each file holds consecutive slots in order, and a shard's files sort by name in that order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
