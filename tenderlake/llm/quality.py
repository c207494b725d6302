"""Score document quality by combining a text classifier with empirical Bayes site priors.

The rate of good documents is estimated at three levels: corpus, host, and path within a host. Each
level is shrunk towards its parent by adding pseudo-counts at the parent's rate. The prior strength
is estimated from the variance between hosts, and between paths within a host. A site with two pages
therefore stays close to the corpus rate, while one with thousands is dominated by its own data. A
document's path rate is its prior, and its text provides the evidence.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    when,
    zeroifnull,
)

from tenderlake.llm.documents import (
    annotate,
    document_key,
    materialized,
    exclude_documents,
)
from tenderlake.llm.text_classifier import TextClassifier
from tenderlake.operators.skew import broadcast_or_salted_join
from tenderlake.sources.folders import materialize

MIN_SCORE = 0.5

# Bounds on the prior strength of the parent level, as document pseudo-counts.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e9

_HOST, _PATH = ["host"], ["host", "path"]


@dataclass(frozen=True)
class Site:
    """Column expressions for a document's host and path. Null is treated as a separate site."""

    host: Column
    path: Column

    @classmethod
    def of_url(cls, url: Column) -> "Site":
        """Extract the lowercase host without 'www.' and the first directory of the path."""
        host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
        top_dir = regexp_extract(path, "^/([^/]*)/", 1)
        return cls(regexp_replace(lower(host), r"^www\.", ""), top_dir)

    @property
    def key(self) -> Column:
        # Wrap the values in arrays to make the join keys null-safe.
        return document_key(
            array(self.host).alias("host"), array(self.path).alias("path")
        )


def _posterior(prior: Column) -> Column:
    """Return the probability that a document is good, given `prior` and its `evidence`."""
    return prior / (prior + (1 - prior) * exp(-col("evidence")))


def _combine_strengths(strength: Column, other_strength: float) -> Column:
    """Return the effective sample size of a rate with two sources of uncertainty."""
    return strength * other_strength / (strength + other_strength)


def estimate_prior_strength(
    groups: DataFrame, parent_cols: Sequence[str], rate: float
) -> float:
    """Estimate the pseudo-count of the parent rate from each group's `count` and `good`.

    Uses the ANOVA estimator for a beta-binomial: the more overdispersed the rates within a parent,
    the weaker the prior.
    """
    count = col("count").cast("double")
    good = col("good")
    parent_stats = groups.groupBy(*parent_cols).agg(
        (F.sum(good * good / count) - F.sum(good) ** 2 / F.sum(count)).alias("spread"),
        (F.count("*") - 1).alias("freedom"),
        (F.sum(count) - F.sum(count * count) / F.sum(count)).alias("reach"),
    )
    totals = (zeroifnull(F.sum(name)) for name in ("spread", "freedom", "reach"))
    sum_squares, dof, adjusted_count = parent_stats.agg(*totals).first()
    overdispersion = sum_squares / (rate * (1 - rate)) - dof
    if overdispersion <= 0 or adjusted_count - dof < 1:
        return _STRONGEST_PRIOR
    return min(
        max((adjusted_count - dof) / overdispersion - 1, _WEAKEST_PRIOR),
        _STRONGEST_PRIOR,
    )


def _with_priors(paths: DataFrame, base_rate: float) -> DataFrame:
    """Add each path's `host_rate`, estimated from the host's other paths, and its `strength`.

    A path is a single observation of its host, however many documents it has. Its weight in the
    host rate is therefore bounded by the host's prior strength.
    """
    count, good = paths.agg(
        *(zeroifnull(F.sum(name)) for name in ("count", "good"))
    ).first()
    corpus_rate = (good + _WEAKEST_PRIOR * base_rate) / (count + _WEAKEST_PRIOR)
    host_strength = estimate_prior_strength(paths, _HOST, corpus_rate)

    weight = _combine_strengths(col("count"), host_strength)
    weighted_good = weight * col("good") / col("count")
    hosts = materialize(
        paths.groupBy(_HOST).agg(
            F.sum(weight).alias("count"), F.sum(weighted_good).alias("good")
        )
    )
    corpus_strength = estimate_prior_strength(hosts, [], corpus_rate)

    effective_count = col("host_count") - weight + corpus_strength
    host_rate = (
        col("host_good") - weighted_good + corpus_strength * corpus_rate
    ) / effective_count
    hosts = hosts.toDF(*_HOST, "host_count", "host_good")
    return broadcast_or_salted_join(paths, hosts, _HOST, spread_by=["path"]).select(
        *paths.columns,
        host_rate.alias("host_rate"),
        _combine_strengths(effective_count, host_strength).alias("strength")
    )


@materialized
def _score_documents(
    docs: DataFrame, classifier: TextClassifier, site: Site, min_score: float
) -> DataFrame:
    classified = docs.select(
        site.key,
        classifier.evidence(docs.sparkSession, col("text")).alias("evidence"),
        col("text").rlike(r"(?U)\S").eqNullSafe(True).alias("has_text"),
    )
    classified = materialize(classified.distinct()).select("*", "doc.host", "doc.path")
    text_score = _posterior(lit(classifier.good_rate))
    paths = materialize(
        classified.groupBy(_PATH).agg(
            F.count("*").alias("count"), F.sum(text_score).alias("good")
        )
    )
    paths = _with_priors(paths, classifier.good_rate)

    # Use a leave-one-out path rate to avoid counting the document's own text twice.
    others_good = greatest(col("good") - text_score, lit(0.0))
    strength = col("strength")
    path_rate = (others_good + strength * col("host_rate")) / (
        col("count") - 1 + strength
    )
    score = when(col("has_text"), _posterior(path_rate)).otherwise(0.0)
    return broadcast_or_salted_join(classified, paths, _PATH, spread_by=["doc"]).select(
        "doc",
        "evidence",
        "host_rate",
        path_rate.alias("path_rate"),
        score.alias("score"),
        (col("has_text") & (score >= min_score)).alias("kept"),
    )


def with_quality_score(
    docs: DataFrame,
    classifier: TextClassifier,
    site: Site,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add each document's `score`, the probability that it is good, and a `kept` flag.

    The score combines the text's `evidence`, a log-likelihood ratio, with the `path_rate`, which
    is shrunk towards the `host_rate` of the host's other paths. Rates are estimated from the
    classifier's predictions for all other documents, labelled or not.

    Null or blank text scores 0 and is never kept. The `min_score` threshold is inclusive. Rows with
    the same id, text and site count once towards their site. See `tenderlake.llm` for other edge
    cases.
    """
    return annotate(
        docs, _score_documents(docs, classifier, site, min_score), key=site.key
    )


def drop_low_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    site: Site,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows that `with_quality_score` marks as `kept`, unchanged."""
    return exclude_documents(
        docs,
        _score_documents(docs, classifier, site, min_score).filter("NOT kept"),
        site.key,
    )
