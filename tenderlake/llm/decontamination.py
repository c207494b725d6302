"""Finding and removing benchmark passages in training text. Only built-in functions are used.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A to Z in lower case.
A window is any `window_words` consecutive words of a benchmark item, or the whole of a shorter one.
The hashes of all windows are broadcast, every position of every document is looked up where it is
scanned, and only the hits, once compared word for word, are shuffled.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tenderlake.llm.documents import (
    annotate,
    keyed_texts,
    materialized,
    exclude_documents,
)
from tenderlake.llm.expressions import (
    ascii_lower,
    let,
    merge_spans,
    spans_or_empty,
    elements_outside_spans,
    index_range,
    span,
)
from tenderlake.operators.skew import broadcast_or_salted_join, tiled_join
from tenderlake.sources.folders import materialize

WINDOW_WORDS = 10

# The most hashes in one broadcast. A larger benchmark is looked for in several scans.
MAX_BROADCAST_HASHES = 8_000_000

# Listed one by one, which the JVM matches eight times faster than a class of several ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Texts are scanned in overlapping blocks, so that no position drags a long text along.
_BLOCK_WORDS = 256


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(
        ascii_lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0
    )


def _word_hashes(words: Column | str) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Each `window` of each `item_id`."""
    if width < 1:
        raise ValueError("A window needs at least one word.")

    def windows(words: Column) -> Column:
        count = greatest(size(words) - width + 1, least(size(words), lit(1)))
        return transform(
            index_range(count), lambda start: F.slice(words, start + 1, width)
        )

    return benchmark.select(
        "item_id", explode(let(_tokenize("text"), windows)).alias("window")
    )


def _find_candidate_windows(
    docs: DataFrame, hashes: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """The `doc`, `start` and `window` of every stretch of words whose hash is among `hashes`."""

    def blocks(words: Column) -> Column:
        def block(number: Column) -> Column:
            offset = number * _BLOCK_WORDS
            own = F.slice(words, offset + 1, _BLOCK_WORDS + max(widths) - 1)
            return struct(offset.alias("offset"), own.alias("words"))

        return transform(index_range(ceil(size(words) / _BLOCK_WORDS)), block)

    def stretch(array: str) -> Column:
        return F.slice(array, col("place") + 1, col("width"))

    places = index_range(least(size("words") - col("width") + 1, lit(_BLOCK_WORDS)))
    start = col("offset") + col("place")
    return (
        keyed_texts(docs)
        .select("doc", inline(let(_tokenize("text"), blocks)))
        .withColumn("word_hashes", _word_hashes("words"))
        .withColumn("width", explode(lit(list(widths))))
        .withColumn("place", explode(places))
        .join(
            broadcast(hashes),
            xxhash64(stretch("word_hashes")) == col("hash"),
            "left_semi",
        )
        .select("doc", start.alias("start"), stretch("words").alias("window"))
    )


def _find_verified_matches(
    docs: DataFrame, windows: DataFrame, max_hashes: int
) -> DataFrame:
    """The `doc`, `start` and `window` of every verified occurrence."""
    distinct = windows.select("window").distinct()
    windows = materialize(distinct.withColumn("hash", xxhash64(_word_hashes("window"))))
    counts = dict(windows.groupBy(size("window")).count().collect()) or {1: 1}
    scans = math.ceil(sum(counts.values()) / max_hashes)
    parts = (
        windows.select("hash").filter(pmod("hash", scans) == part)
        for part in range(scans)
    )
    hits = reduce(
        DataFrame.union,
        (
            materialize(_find_candidate_windows(docs, one, sorted(counts)))
            for one in parts
        ),
    )
    return broadcast_or_salted_join(
        hits, windows, ["window"], spread_by=["doc", "start"]
    )


@materialized
def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, width: int, max_hashes: int
) -> DataFrame:
    """Each `doc` with an occurrence. No items are listed, however many share a prompt."""
    windows = _benchmark_windows(benchmark, width)
    return _find_verified_matches(docs, windows, max_hashes).select("doc").distinct()


@materialized
def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """For each contaminated `doc`, its `hit_words` and `item_ids`. No text is shuffled.

    Items meet each document once per distinct window, in tiles where a prompt is common to both.
    """
    windows = _benchmark_windows(benchmark, window_words)
    verified = materialize(_find_verified_matches(docs, windows, max_broadcast_hashes))
    occurrence = span(col("start"), col("start") + size("window"))
    spans = verified.groupBy("doc").agg(
        merge_spans(collect_set(occurrence)).alias("hit_words")
    )
    items = (
        tiled_join(
            verified.select("doc", "window").distinct(), windows.distinct(), ["window"]
        )
        .groupBy("doc")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return spans.join(items, "doc")


def hit_columns(found: Column) -> dict[str, Column]:
    """The columns of a row of `find_passages`, which are empty for a document without one."""
    item_ids = coalesce(found["item_ids"], F.array())
    return {"hit_words": spans_or_empty(found["hit_words"]), "item_ids": item_ids}


def remove_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Add what each document shares with a benchmark of `item_id` and `text`, and what is left.

    `hit_words` are the spans of words inside any occurrence of a window, and `item_ids` the sorted
    items that those windows come from. `kept_text` is the text without those words and the
    punctuation that follows each of them; it is null where the text is.

    An item without words matches nothing, and neither does an empty benchmark. Items with equal
    ids are listed once. An item with a null id causes hits but is not listed. For odd documents
    see `tenderlake.llm`.
    """
    lead = regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    words = regexp_extract_all("text", lit(f"{WORD_PATTERN}[{_SEPARATORS}]*"), 0)
    shortened = concat(
        lead, array_join(elements_outside_spans(words, col("hit_words")), "")
    )
    found = find_passages(docs, benchmark, window_words, max_broadcast_hashes)
    return annotate(docs, found, hit_columns).withColumn(
        "kept_text", when(size("hit_words") > 0, shortened).otherwise(col("text"))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """The rows, unchanged, in which `remove_benchmark_passages` would find nothing."""
    return exclude_documents(
        docs,
        _find_contaminated_docs(docs, benchmark, window_words, max_broadcast_hashes),
    )
