"""Whitespace handling, tokenization and keyword stemming."""

import operator
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    forall,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
)

from tenderlake.vocabulary import UNKNOWN

# Characters with the Unicode White_Space property. Spark's trim only removes the ASCII space.
WHITE_SPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and not "\x1c" <= char <= "\x1f"
)

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"

# Strips trailing vowels and soft signs, but never shortens a word to fewer than three characters.
_STEM_PATTERN = "^(.{1,3}.*?)[аеиоуыэюяйь]*$"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def clean_text(text: Column | str) -> Column:
    """Strip the text and replace null with ''."""
    return coalesce(strip(text), lit(""))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def or_unknown(label: Column | str) -> Column:
    """Replace a null label with 'unknown'."""
    return coalesce(label, lit(UNKNOWN))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return clean_text(text) == ""


def fold_case(text: Column | str) -> Column:
    """Lowercase the text and normalize ё to е. Null becomes ''."""
    return replace(lower(coalesce(text, lit(""))), lit("ё"), lit("е"))


def words(text: Column | str) -> Column:
    """Apply `fold_case` and tokenize into alphanumeric words. Null becomes an empty array."""
    return regexp_extract_all(fold_case(text), lit(_WORD_PATTERN), 0)


def has_words(text: Column) -> Column:
    """Return whether the text contains a word. Cheaper than tokenizing with `words`."""
    return text.rlike(_WORD_PATTERN)


def distinct_words(text: Column | str) -> Column:
    """Return the distinct words in the text."""
    return array_distinct(words(text))


def name_key(text: Column | str) -> Column:
    """Join the words with single spaces to build a key that ignores case and punctuation."""
    return array_join(words(text), " ")


def to_searchable_text(text: Column | str) -> Column:
    """Put a space before each word so that word prefix matching becomes a substring check."""
    return concat(lit(" "), name_key(text))


def stem(word: Column | str) -> Column:
    return regexp_extract(word, _STEM_PATTERN, 1)


def stems(text: Column | str) -> Column:
    """Return the distinct word stems of a search query."""
    return array_distinct(transform(words(text), stem))


def has_stems(searchable_text: Column, query_stems: Column) -> Column:
    """Return whether every stem is a prefix of some word in the output of `to_searchable_text`."""
    return forall(
        query_stems, lambda term: searchable_text.contains(concat(lit(" "), term))
    )


def has_phrase(searchable_text: Column, phrase: str) -> Column:
    """Match a literal phrase like `has_stems`, using plain substring checks."""
    phrase_words = re.findall(r"[^\W_]+", phrase.lower().replace("ё", "е"))
    conditions = [
        searchable_text.contains(" " + re.sub(_STEM_PATTERN, r"\1", word))
        for word in phrase_words
    ]
    return reduce(operator.and_, conditions, lit(True))
