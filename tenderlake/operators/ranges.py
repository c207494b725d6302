"""Join keys that turn a point-in-range join into an equi-join, matching each pair at most once."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    concat_ws,
    flatten,
    floor,
    lit,
    log2,
    shiftright,
    transform,
    when,
)


def dyadic_cells(position: Column, bits: int) -> Column:
    """Return the cells containing a position in [0, 2**bits - 1]. Null maps only to the root cell.

    Cell 1 is the root and covers the whole axis. Cell n splits into halves 2n and 2n + 1.
    """
    non_root_cells = [shiftright(position + 2**bits, level) for level in range(bits)]
    return array_compact(array(*non_root_cells, lit(1)))


def dyadic_cover(low: Column, high: Column, bits: int) -> Column:
    """Return the minimal set of cells that exactly covers the inclusive range [low, high]."""

    def get_boundary_cells(width: Column) -> Column:
        start = ceil((low + 2**bits) / width)
        end = floor((high + 1 + 2**bits) / width)
        unpaired_cells = array(when(start % 2 == 1, start), when(end % 2 == 1, end - 1))
        return when(start < end, array_compact(unpaired_cells))

    widths = lit([2**level for level in range(bits + 1)])
    return flatten(array_compact(transform(widths, get_boundary_cells)))


def exponential_bucket(distance: Column) -> Column:
    """Assign a distance to buckets that double in width. Values below 1 go to bucket 0."""
    return when(distance < 1, 0).otherwise(floor(log2(distance)) + 1)


def combine_cells(x_cells: Column, y_cells: Column) -> Column:
    """Return a composite key for each pair in the Cartesian product of two axes' cells."""
    return flatten(
        transform(x_cells, lambda x: transform(y_cells, lambda y: concat_ws("/", x, y)))
    )
