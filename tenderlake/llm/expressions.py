"""Column expressions for the lines, words or bytes of a text, and for spans over them.

A span is a struct of `start` and `end` that represents a zero-based, half-open interval.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    coalesce,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark may inline a column into a lambda that uses it and re-evaluate it for every element,
    which is quadratic in the text length. Binding it to a lambda variable prevents this.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., count - 1, or an empty array if `count` is not positive."""
    indices = sequence(lit(0), count.cast("int") - 1)
    return when(count > 0, indices).otherwise(F.array().cast("array<int>"))


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def spans_or_empty(spans: Column) -> Column:
    return coalesce(spans, F.array().cast(SPANS_TYPE))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them in sorted order."""

    def merge_sorted(sorted_spans: Column) -> Column:
        def starts_group(current: Column, index: Column) -> Column:
            return coalesce(
                current["start"] > get(sorted_spans, index - 1)["end"], lit(True)
            )

        def ends_group(current: Column, index: Column) -> Column:
            return coalesce(
                current["end"] < get(sorted_spans, index + 1)["start"], lit(True)
            )

        return zip_with(
            F.filter(sorted_spans, starts_group)["start"],
            F.filter(sorted_spans, ends_group)["end"],
            span,
        )

    # Sorting starts and ends independently preserves coverage and eliminates nested spans.
    def sort_endpoints(raw_spans: Column) -> Column:
        return zip_with(
            sort_array(raw_spans["start"]), sort_array(raw_spans["end"]), span
        )

    return let(let(spans, sort_endpoints), merge_sorted)


def total_span_length(spans: Column) -> Column:
    """Count the positions covered by `spans`, which must already be merged (see `merge_spans`)."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, s: acc + s["end"] - s["start"]
    )


def span_gaps(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after already merged spans, including empty gaps."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length)
    return zip_with(starts, ends, span)


def elements_outside_spans(elements: Column, spans: Column) -> Column:
    """Return the array elements not covered by `spans`, which must already be merged."""

    def collect_uncovered(array: Column) -> Column:
        def slice_gap(gap: Column) -> Column:
            return F.slice(array, gap["start"] + 1, gap["end"] - gap["start"])

        return flatten(transform(span_gaps(spans, size(array)), slice_gap))

    return let(elements, collect_uncovered)
