"""Exact best-match search on names by word-level Jaccard similarity, without a cross join.

Names with identical words are matched first with an equi-join, and only the rest are searched.

With each name's words sorted rarest first, the first two words that similar names share fall in
a short prefix of both. Names are joined only on such word pairs (Wang, Li and Feng, "Can we beat
the prefix filtering?", 2012). Similarity then depends only on the names' sizes and remaining
words, so names that agree on these are deduplicated into one signature before comparison. This
collapses the many names that differ only in a town or a brand.

Word pairs become hot keys as the catalogue grows. Once a name's comparisons would cost more than
enumerating the subsets of its remaining words, it is expanded into those subsets. Two expanded
names are joined only on an equal subset, so the cost per name depends only on its length.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_remove,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tenderlake.concurrency import run_concurrently
from tenderlake.operators.keys import keep_first
from tenderlake.operators.skew import broadcast_or_salted_join, salted_join, tiled_join
from tenderlake.sources.folders import materialize

# Names with more words than this produce too many pairs, so they are joined on single words.
_MAX_WORDS_FOR_PAIRS = 24

# Signatures with more subsets than this are compared word by word instead of being expanded.
_MAX_SUBSETS = 16_384


def _union_probes_and_pool(probes: DataFrame, pool: DataFrame) -> DataFrame:
    """Union probes and pool, nulling `owner` unless it appears on both sides, which is rare."""
    shared_owners = materialize(probes.select("owner").intersect(pool.select("owner")))
    names = pool.select("id", "owner", "words", lit(False).alias("is_probe"))
    names = names.union(probes.select("id", "owner", "words", lit(True)))
    owner_lookup = shared_owners.withColumn("barred", col("owner"))
    names = broadcast_or_salted_join(
        names, owner_lookup, ["owner"], "left", spread_by=["id"]
    )
    return names.selectExpr("id", "barred AS owner", "words", "is_probe")


def _sort_words_by_frequency(names: DataFrame) -> DataFrame:
    """Add each name's `size` and reduce `words` to hashes found on both sides, rarest first."""
    name_cols = ["id", "owner", "is_probe", "size"]
    word_hash = explode(transform("words", lambda word: xxhash64(word))).alias("word")
    occurrences = materialize(
        names.withColumn("size", F.size("words")).select(*name_cols, word_hash)
    )
    pair_count = count_if("is_probe").cast("double") * count_if(~col("is_probe"))
    shared_words = (
        occurrences.groupBy("word")
        .agg(pair_count.alias("meetings"))
        .filter("meetings > 0")
    )
    return (
        broadcast_or_salted_join(occurrences, shared_words, ["word"], spread_by=["id"])
        .groupBy(name_cols)
        .agg(array_sort(collect_list(struct("meetings", "word"))).word.alias("words"))
    )


def _other_owner_match_id() -> Column:
    """Return the id of `least`, else of `greatest`, skipping pool rows with the probe's owner."""
    owner = col("owner")
    candidates = (col("least"), col("greatest"))
    return coalesce(
        *(when(row.owner == owner, None).otherwise(row.id) for row in candidates)
    )


def _with_exact_matches(probes: DataFrame, pool: DataFrame) -> DataFrame:
    """Add the `match_id` of a pool row with identical words and a different owner, if any."""
    words_hash = xxhash64("size", "words").alias("wording")
    row = struct("owner", "id")
    pool_by_hash = materialize(
        pool.filter(F.size("words") == col("size"))
        .groupBy(words_hash)
        .agg(F.min(row).alias("least"), F.max(row).alias("greatest"))
    )
    return broadcast_or_salted_join(
        probes.select("*", words_hash),
        pool_by_hash,
        ["wording"],
        "left",
        spread_by=["id"],
    ).select(*probes.columns, _other_owner_match_id().alias("match_id"))


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of words a name must share to reach the threshold."""
    return ceil(col("size") * threshold.numerator / threshold.denominator).cast("int")


def _build_signatures(
    names: DataFrame, threshold: Fraction, use_pairs: Column, use_singles: Column
) -> DataFrame:
    """Build one row per prefix signature: a join `key` of `met` words and their suffix, `rest`."""
    slack = F.size("words") - _min_overlap(threshold)
    first = col("first")
    last = col("last")
    prefix_end = least(slack + 1, F.size("words") - 1)
    second_indices = when(
        use_pairs & (first < prefix_end), sequence(first + 1, prefix_end)
    ).otherwise(array())
    last_indices = when(use_singles, array_append(second_indices, first)).otherwise(
        second_indices
    )
    signature_cols = {
        "key": xxhash64(get("words", first), get("words", last)),
        "met": when(first == last, 1).otherwise(2),
        "rest": F.slice("words", last + 2, F.size("words")),
    }
    return (
        names.filter(slack >= 0)
        .withColumn("first", explode(sequence(lit(0), slack)))
        .withColumn("last", explode(last_indices))
        .withColumns(signature_cols)
    )


def _build_probe_signatures(probes: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the probe signatures. Equivalent signatures share a `question` id."""
    # A very short probe can match on one shared word, so it is also keyed by single words.
    use_pairs = col("size").between(int(1 / threshold) + 1, _MAX_WORDS_FOR_PAIRS)
    signatures = _build_signatures(probes, threshold, use_pairs, ~use_pairs)
    return signatures.withColumn("question", xxhash64("key", "size", "owner", "rest"))


def _build_pool_signatures(pool: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the distinct pool signatures, each with its `least` and `greatest` (owner, id).

    Two rows are enough: if any row's owner differs from a probe's, so does one of these two.
    """
    size = col("size")
    max_short_size = int(1 / threshold)
    row = struct("owner", "id")
    use_pairs = size <= int(_MAX_WORDS_FOR_PAIRS / threshold)
    use_singles = (size <= int(max_short_size / threshold)) | (
        size > int(_MAX_WORDS_FOR_PAIRS * threshold)
    )
    return (
        _build_signatures(pool, threshold, use_pairs, use_singles)
        .groupBy("key", "met", "rest", "size")
        .agg(F.min(row).alias("least"), F.max(row).alias("greatest"))
    )


def _comparisons_per_signature(probe_sigs: DataFrame, pool_sigs: DataFrame) -> float:
    """Return the average number of pairs per signature that a plain join on `key` would produce."""
    combined = probe_sigs.selectExpr("key", "true AS asks").union(
        pool_sigs.selectExpr("key", "false")
    )
    pair_count = count_if("asks").cast("double") * count_if(~col("asks"))
    key_stats = combined.groupBy("key").agg(
        pair_count.alias("pairs"), count("*").alias("signatures")
    )
    return key_stats.agg(F.sum("pairs") / F.sum("signatures")).first()[0] or 0.0


def _flag_hot_signatures(
    signatures: DataFrame,
    other_side: DataFrame,
    threshold: Fraction,
    subset_cost: float,
) -> DataFrame:
    """Keep signatures with candidates, setting `is_crowded` where subset expansion is cheaper."""
    suffix_size = F.size("rest")
    slack = suffix_size + col("met") - _min_overlap(threshold)
    # Count the ways to omit at most `slack` words: a sum of binomials, using Horner's rule.
    subset_count = aggregate(
        when(slack > 0, sequence(slack, lit(1))).otherwise(array()),
        lit(1.0),
        lambda acc, k: 1 + acc * (suffix_size - k + 1) / k,
    )
    key_counts = materialize(other_side.groupBy("key").count())
    subset_limit = least(col("count") / subset_cost, lit(_MAX_SUBSETS))
    return (
        broadcast_or_salted_join(
            signatures, key_counts, ["key"], spread_by=["rest", "size"]
        )
        .withColumn("is_crowded", subset_count <= subset_limit)
        .drop("count")
    )


def _expand_hot_signatures(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode hot signatures to one row per large enough subset of `rest`, hashed into the key."""
    min_subset_size = _min_overlap(threshold) - col("met")

    def add_subsets_without(subsets: Column, word: Column) -> Column:
        reducible = F.filter(subsets, lambda subset: F.size(subset) > min_subset_size)
        return concat(
            subsets, transform(reducible, lambda subset: array_remove(subset, word))
        )

    signature_cols = {
        "key": xxhash64("key", F.size("subset"), "subset"),
        "met": col("met") + F.size("subset"),
        "rest": array().cast("array<bigint>"),
    }
    return (
        signatures.filter("is_crowded")
        .withColumn(
            "subset", explode(aggregate("rest", array("rest"), add_subsets_without))
        )
        .withColumns(signature_cols)
        .drop("subset")
    )


def _build_candidate_pairs(
    probe_sigs: DataFrame, pool_sigs: DataFrame, threshold: Fraction, subset_cost: float
) -> DataFrame:
    """Join each distinct probe signature to the pool signatures it must be compared with."""
    probes = probe_sigs.select(
        "question", "key", "met", "rest", "size", "owner"
    ).distinct()
    probes, pool = run_concurrently(
        probes.sparkSession,
        partial(materialize, probes),
        partial(materialize, pool_sigs),
    )
    pool_exprs = [
        "key",
        "rest AS their_rest",
        "size AS their_size",
        "least",
        "greatest",
    ]
    if _comparisons_per_signature(probes, pool) <= subset_cost:
        return tiled_join(probes, pool.selectExpr(pool_exprs), ["key"])

    probe_sigs = materialize(_flag_hot_signatures(probes, pool, threshold, subset_cost))
    pool_sigs = materialize(_flag_hot_signatures(pool, probes, threshold, subset_cost))
    # Among pool rows with the same subset and no owner restriction, only the shortest can be best.
    size_group = when(col("least.owner").isNotNull(), col("size"))
    expanded_pool = (
        _expand_hot_signatures(pool_sigs, threshold)
        .groupBy("key", "met", "rest", "is_crowded", size_group)
        .agg(
            F.min("size").alias("size"),
            F.min(struct("size", "least"))["least"].alias("least"),
            F.max(struct(-col("size"), "greatest"))["greatest"].alias("greatest"),
        )
    )
    # A regular probe signature joins all pool signatures with its key. A hot one joins hot pool
    # signatures on subsets, and the rest on a secondary key.
    secondary_key = xxhash64("key")
    left = (
        probe_sigs.filter("NOT is_crowded")
        .union(probe_sigs.filter("is_crowded").withColumn("key", secondary_key))
        .union(_expand_hot_signatures(probe_sigs, threshold))
        .drop("is_crowded")
    )
    right = (
        pool_sigs.union(
            pool_sigs.filter("NOT is_crowded").withColumn("key", secondary_key)
        )
        .union(expanded_pool.select(pool_sigs.columns))
        .selectExpr(pool_exprs)
    )
    return tiled_join(materialize(left), materialize(right), ["key"])


def _verify_candidate_pairs(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Score candidate pairs and keep those with different owners that reach the threshold."""

    def jaccard(suffix_overlap: Column) -> Column:
        overlap = col("met") + suffix_overlap
        return overlap / (col("size") + col("their_size") - overlap)

    upper_bound = jaccard(least(F.size("rest"), F.size("their_rest")))
    similarity = jaccard(F.size(array_intersect("rest", "their_rest"))).alias(
        "similarity"
    )
    return (
        pairs.filter(upper_bound >= float(threshold))
        .select("question", similarity, _other_owner_match_id().alias("match_id"))
        .filter((col("similarity") >= float(threshold)) & col("match_id").isNotNull())
    )


def find_best_matches(
    probes: DataFrame, pool: DataFrame, threshold: Fraction, subset_cost: float = 1
) -> DataFrame:
    """Find each probe's most similar pool row with a different owner, if it reaches the threshold.

    Both inputs have a unique `id`, an `owner` and distinct `words`. Returns `id`, `match_id` and
    `similarity`. `subset_cost` is the number of comparisons a subset must save to be enumerated.
    It does not affect similarity scores, and 1 gives the fewest comparisons.
    """
    names = materialize(_sort_words_by_frequency(_union_probes_and_pool(probes, pool)))
    pool = names.filter("NOT is_probe")
    probes = materialize(_with_exact_matches(names.filter("is_probe"), pool))
    exact_matches = probes.filter("match_id IS NOT NULL").select(
        "id", "match_id", lit(1.0)
    )
    probe_sigs = _build_probe_signatures(probes.filter("match_id IS NULL"), threshold)
    pairs = _build_candidate_pairs(
        probe_sigs, _build_pool_signatures(pool, threshold), threshold, subset_cost
    )
    order_by = [-col("similarity"), "match_id"]
    best_per_sig = keep_first(
        _verify_candidate_pairs(pairs, threshold), ["question"], order_by
    )
    probe_sig_ids = probe_sigs.select("id", "question")
    candidates = salted_join(
        probe_sig_ids, best_per_sig, ["question"], spread_by=["id"]
    )
    fuzzy_matches = keep_first(candidates.drop("question"), ["id"], order_by)
    return fuzzy_matches.select("id", "match_id", "similarity").union(exact_matches)
