"""Keyword search that finds every inflected form of a Russian noun or adjective.

The small set of search words is expanded into word forms, so the much larger set of tender names
needs no dictionary lookup and is equi-joined to the searches on stems. Out-of-vocabulary words are
matched by stem or, optionally, expanded using every declension they could belong to. Almost all
overgenerated forms are non-words, which match nothing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_union,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    explode_outer,
    flatten,
    forall,
    get,
    left,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tenderlake.functions.text import distinct_words, fold_case, stem, strip
from tenderlake.operators.skew import broadcast_or_salted_join
from tenderlake.sources.folders import materialize

# The case endings of Russian declensions, with ё written as е and '-' for the bare stem.
DECLENSIONS = (
    "- а у о е ы и ом ем ой ов ев ей ам ами ах",
    "ь я ю е и ем ей ью ям ями ях",
    "ий ия ие ию ии ием ией иев иям иями иях",
    "ей ея ею ее еи еем еей еев еям еями еях",
    "ай ая аю ае аи аем аев аям аями аях",
    "ой оя ою ое ои оем оев оям оями оях",
    "анин анина анину анином анине ане ан анам анами анах",
    "янин янина янину янином янине яне ян янам янами янах",
    "ье ья ью ьи ьем ьей ей ьям ьями ьях",
    "ый ий ой ая ое ые ие ого ому ым им ом ую ых их ыми ими",
    "ий яя ая ее ие его ему им ем юю ую ей их ими",
)

# Words whose forms do not share one stem, or whose stem is too short for rule-based stemming.
IRREGULAR_WORDS = (
    "человек человека человеку человеком человеке люди людей людям людьми людях",
    "ребенок ребенка ребенку ребенком ребенке дети детей детям детьми детях",
    "год года году годом годе годы годов годам годами годах лет",
    "день дня дню днем дне дни дней дням днями днях",
    "время времени временем времена времен временам временами временах",
    "имя имени именем имена имен именам именами именах",
    "семя семени семенем семена семян семенам семенами семенах",
    "мать матери матерью матерей матерям матерями матерях",
    "лед льда льду льдом льде льды льдов",
    "шов шва шву швом шве швы швов швам швами швах",
    "письмо письма письму письмом письме писем письмам письмами письмах",
    "яйцо яйца яйцу яйцом яйце яиц яйцам яйцами яйцах",
    "стул стула стулу стулом стуле стулья стульев стульям стульями стульях",
    "дерево дерева дереву деревом дереве деревья деревьев деревьям деревьями деревьях",
)

_CONSONANT = "[^аеиоуыэюяьй]"

# A fleeting vowel appears only in the form with no ending or just a soft sign: заявка, заявок;
# перечня, перечень. After л it is replaced by a soft sign: пальца, палец.
_FLEETING_VOWEL_DROPPED = f"(?<=.{_CONSONANT})[ое]([кцнлмр]|т(?=ь))ь?$"
_FLEETING_VOWEL_ADDED = f"(?<={_CONSONANT})[ьй]?([кцнлмр]ь?|ть)$"
_VOWELLESS_ENDINGS = ("", "ь")

# A stem has at least three letters, or is a vowel and a consonant (ям-а). For nouns ending in -й,
# the endings include the root vowel, so one letter is enough (ч-ай).
_STEM = f"^...|^[аеиоуыэюя]{_CONSONANT}$"
_ROOT_IN_ENDING = ("аев", "еев", "оев", "иев")


def _table(lines: tuple[str, ...]) -> Column:
    return array(*[split(lit(line.replace("-", "")), " ") for line in lines])


def _get_vowelless_ending(endings: Column) -> Column:
    return get(F.filter(endings, lambda ending: ending.isin(*_VOWELLESS_ENDINGS)), 0)


def _decline(stem: Column, endings: Column) -> Column:
    """Return all forms of a stem, with fleeting-vowel variants if the declension allows them."""
    short_form = concat(stem, _get_vowelless_ending(endings))
    vowel_variants = [
        regexp_replace(short_form, _FLEETING_VOWEL_ADDED, f"{vowel}$1")
        for vowel in "ое"
    ]
    regular_forms = transform(endings, lambda ending: concat(stem, ending))
    return concat(regular_forms, array_compact(array(*vowel_variants)))


def _get_declension_forms(word: Column, endings: Column) -> Column:
    """Return a word's forms in this declension, if any, using the longest matching ending.

    A word that ends in a consonant may also be a bare stem: систем is not сист with an ending.
    """

    def strip_ending(ending: Column) -> Column:
        return when(word.endswith(ending), left(word, length(word) - length(ending)))

    def is_valid_stem(stem: Column) -> Column:
        has_root_vowel = arrays_overlap(endings, lit(list(_ROOT_IN_ENDING)))
        return stem.rlike(_STEM) | (has_root_vowel & (stem != ""))

    shortest_stem = array_min(F.filter(transform(endings, strip_ending), is_valid_stem))
    bare_stem = strip_ending(_get_vowelless_ending(endings))
    bare_stem = when(
        bare_stem.rlike(_STEM) & bare_stem.rlike(f"{_CONSONANT}$"), bare_stem
    )
    reduced_stem = regexp_replace(word, _FLEETING_VOWEL_DROPPED, "$1")
    reduced_stem = when(bare_stem.isNotNull() & (reduced_stem != word), reduced_stem)
    soft_sign_stem = regexp_replace(reduced_stem, "л(?=.$)", "ль")
    stems = array_compact(array(shortest_stem, bare_stem, reduced_stem, soft_sign_stem))
    return flatten(transform(stems, lambda stem: _decline(stem, endings)))


def word_forms(word: Column) -> Column:
    """Return an array of the given lowercase word and all its candidate inflected forms."""
    irregular_forms = flatten(
        F.filter(_table(IRREGULAR_WORDS), lambda forms: array_contains(forms, word))
    )
    regular_forms = flatten(
        transform(
            _table(DECLENSIONS), lambda endings: _get_declension_forms(word, endings)
        )
    )
    return array_union(
        array(word),
        when(size(irregular_forms) > 0, irregular_forms).otherwise(regular_forms),
    )


def _expand_word_forms(
    words_df: DataFrame, dictionary_df: DataFrame, decline_unlisted: bool
) -> DataFrame:
    """Return each distinct `word` with a `term` struct defining which tender name words match it.

    A term matches its `forms` and any word with its `stem`, except `namesakes`. Those are in the
    dictionary, like the search word itself, so they match only if they share a lemma with it.
    """
    lemma = fold_case(strip("lemma"))
    form = fold_case(strip("word_form"))
    entries_df = materialize(
        dictionary_df.filter((lemma != "") & (form != ""))
        .select(lemma.alias("lemma"), explode(array(form, lemma)).alias("word"))
        .distinct()
        .withColumn("stem", stem("word"))
    )
    search_entries_df = entries_df.join(words_df, "word", "left_semi")

    def collect_words_by(join_key: str, output_col: str) -> DataFrame:
        related_df = entries_df.select(join_key, col("word").alias("other"))
        return (
            search_entries_df.join(related_df, join_key)
            .groupBy("word")
            .agg(collect_set("other").alias(output_col))
        )

    empty_array = array().cast("array<string>")
    use_rules = col("forms").isNull() & decline_unlisted
    term = struct(
        length("word").alias("length"),
        when(~use_rules, stem("word")).alias("stem"),
        coalesce(
            "forms", word_forms(col("word")) if decline_unlisted else empty_array
        ).alias("forms"),
        coalesce("namesakes", empty_array).alias("namesakes"),
    )
    known_words_df = collect_words_by("lemma", "forms").join(
        collect_words_by("stem", "namesakes"), "word"
    )
    return words_df.join(known_words_df, "word", "left").select(
        "word", term.alias("term")
    )


def _matches_term(term: Column, token: Column) -> Column:
    matches_stem = token.stems.eqNullSafe(term.stem) & ~array_contains(
        term.namesakes, token.words
    )
    return matches_stem | array_contains(term.forms, token.words)


def match_word_forms(
    tenders_df: DataFrame,
    searches_df: DataFrame,
    dictionary_df: DataFrame,
    decline_unlisted: bool = False,
) -> DataFrame:
    """Match searches to tenders by registration number or by a form of every word in the name."""

    def add_number_key(join_keys: Column, number_col: str) -> Column:
        return array_union(join_keys, array(concat(lit("#"), col(number_col))))

    words_df = searches_df.select(
        "search_id",
        strip("search_text").alias("number_text"),
        explode(distinct_words("search_text")).alias("word"),
    )
    longest_term = array_max("terms")
    term_stems = array_compact(
        array_append(transform(longest_term.forms, stem), longest_term.stem)
    )
    expanded_df = materialize(
        words_df.join(
            _expand_word_forms(
                words_df.select("word").distinct(), dictionary_df, decline_unlisted
            ),
            "word",
        )
        .groupBy("search_id", "number_text")
        .agg(collect_list("term").alias("terms"))
        .withColumn("anchors", add_number_key(term_stems, "number_text"))
    )
    keyed_searches_df = expanded_df.withColumn("anchor", explode("anchors"))
    tender_keys = add_number_key(col("stems"), "reg_number")
    keyed_tenders_df = (
        tenders_df.select(
            "tender_id", "reg_number", distinct_words("tender_name").alias("words")
        )
        .withColumn("stems", transform("words", stem))
        .withColumn("anchor", explode_outer(tender_keys))
    )

    # A pair may match on several join keys. Deduplicate by keeping only the first shared key.
    is_first_key = get(array_intersect(tender_keys, "anchors"), 0) == col("anchor")
    name_tokens = arrays_zip("words", "stems")
    matches_number = col("number_text").eqNullSafe(col("reg_number"))
    matches_name = forall(
        "terms",
        lambda term: exists(name_tokens, lambda token: _matches_term(term, token)),
    )
    matched_tokens = F.filter(
        name_tokens,
        lambda token: exists("terms", lambda term: _matches_term(term, token)),
    )
    matched_words = array_join(sort_array(matched_tokens.words), " ").alias(
        "matched_words"
    )
    return (
        broadcast_or_salted_join(
            keyed_tenders_df, keyed_searches_df, ["anchor"], spread_by=["tender_id"]
        )
        .filter(is_first_key & (matches_number | matches_name))
        .select(
            "search_id", "tender_id", matches_number.alias("by_number"), matched_words
        )
    )
