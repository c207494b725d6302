"""Removal of repeated runs of lines, by overlapping windows. Only built-in functions are used."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_join,
    btrim,
    col,
    collect_list,
    lit,
    md5,
    posexplode,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from tenderlake.llm.documents import annotate, keyed_texts, materialized
from tenderlake.llm.expressions import (
    let,
    merge_spans,
    spans_or_empty,
    elements_outside_spans,
    index_range,
    span,
)

WINDOW_LINES = 3

_PADDING = " \t\v\f\r"


def split_lines(text: Column | str) -> Column:
    return split(text, "\n")


def _non_blank_lines(text: Column | str) -> Column:
    """The `number` and unpadded `content` of each line that is not blank."""

    def described(line: Column, number: Column) -> Column:
        return struct(
            number.alias("number"), btrim(line, lit(_PADDING)).alias("content")
        )

    return F.filter(
        transform(split_lines(text), described), lambda line: line["content"] != ""
    )


def _window_digests(contents: Column, width: int) -> Column:
    def digest(start: Column) -> Column:
        return unhex(md5(array_join(F.slice(contents, start + 1, width), "\n")))

    return transform(index_range(size(contents) - width + 1), digest)


@materialized
def _find_duplicate_spans(docs: DataFrame, width: int) -> DataFrame:
    """For each `doc` that loses lines, the `spans` that go, counted in lines that are not blank.

    A digest has exactly one first occurrence, so it is these that travel back to the documents,
    and every other window is a repeat. However common a window is, it costs one row per task and
    takes part in no join.
    """
    digests = let(
        _non_blank_lines("text")["content"], lambda lines: _window_digests(lines, width)
    )
    # The key serves as one more window. It is always a first, and so tells how many there are.
    windows = array_append(digests, col("doc").cast("string").cast("binary"))
    firsts = (
        keyed_texts(docs)
        .select("doc", posexplode(windows).alias("window", "digest"))
        .groupBy("digest")
        .agg(F.min(struct("doc", "window")).alias("first"))
        .groupBy("first.doc")
        .agg(
            collect_list("first.window").alias("firsts"),
            F.max("first.window").alias("windows"),
        )
    )
    repeats = array_except(index_range(col("windows")), "firsts")
    spans = merge_spans(transform(repeats, lambda start: span(start, start + width)))
    return firsts.filter(size("firsts") <= col("windows")).select(
        "doc", spans.alias("spans")
    )


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Add `kept_text`, the text without its repeated lines, and their spans as `removed_lines`.

    A window is `window_lines` consecutive lines. It is a repeat if an equal window starts earlier
    in the same document, or anywhere in one with a smaller id. Every line that a repeat covers
    goes. Windows are judged on the input, not on what is left of it.

    Lines end at line feeds, and are compared without the white space around them. Blank lines do
    not count towards a window, and go only from the inside of a removed span. A text with too
    few lines for a window stays as it is, and a null text stays null. The rows of one document
    do not count as repeats of each other. For other odd input see `tenderlake.llm`.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line.")

    def in_line_numbers(found: Column) -> dict[str, Column]:
        def renumbered(numbers: Column) -> Column:
            return transform(
                found["spans"],
                lambda one: span(numbers[one["start"]], numbers[one["end"] - 1] + 1),
            )

        spans = when(
            found.isNotNull(), let(_non_blank_lines("text")["number"], renumbered)
        )
        return {"removed_lines": spans_or_empty(spans)}

    removed = col("removed_lines")
    shortened = array_join(elements_outside_spans(split_lines("text"), removed), "\n")
    return annotate(
        docs, _find_duplicate_spans(docs, window_lines), in_line_numbers
    ).withColumn("kept_text", when(size(removed) > 0, shortened).otherwise(col("text")))
