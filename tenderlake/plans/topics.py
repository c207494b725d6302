"""Topic clustering on tender names alone, for browsing the market without classification codes."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    array_sort,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    greatest,
    length,
    lit,
    row_number,
    struct,
    transform,
)

from tenderlake.functions.text import distinct_words, has_words, stems
from tenderlake.operators.learning import TrainingConfig, with_hashed_features
from tenderlake.sources.folders import materialize
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import TENDERS, TOPICS

_WORDS_PER_TOPIC = 5
_FIRST_WORD_WEIGHT = 4
_MAX_STOP_WORD_LENGTH = 3


def _weighted_stems(column_name: str) -> Column:
    """Upweight leading stems by repeating them, as tender names list the item before the buyer."""

    def repeat_stem(stem: Column, position: Column) -> Column:
        return array_repeat(stem, greatest(_FIRST_WORD_WEIGHT - position, lit(1)))

    return flatten(transform(stems(column_name), repeat_stem))


def _assign_topics(
    term_counts: DataFrame, topic_count: int, fitting: TrainingConfig
) -> DataFrame:
    """Add `topic_id` by running k-means on normalized TF-IDF vectors of the hashed `counts`."""
    single_topic = term_counts.withColumn("topic_id", lit(0))
    if term_counts.isEmpty():
        return single_topic
    stages = [
        IDF(inputCol="counts", outputCol="weighted", minDocFreq=2),
        Normalizer(inputCol="weighted", outputCol="features"),
    ]
    features = Pipeline(stages=stages).fit(term_counts).transform(term_counts)
    # Fit duplicate vectors as one weighted point. KMeans fails with fewer points than clusters.
    points = materialize(features.groupBy("features").agg(count("*").alias("weight")))
    num_clusters = min(topic_count, points.count())
    if num_clusters < 2:
        return single_topic
    k_means = KMeans(
        k=num_clusters, predictionCol="topic_id", weightCol="weight", seed=0
    )
    return fitting.run(k_means, points).transform(features)


def _describe_topics(assigned: DataFrame) -> DataFrame:
    """Return each topic's tender count and top words, ranked by frequency and specificity."""
    word_counts = (
        assigned.select(
            "topic_id", explode(distinct_words("tender_name")).alias("word")
        )
        .groupBy("topic_id", "word")
        .agg(count("*").alias("uses"))
    )
    topic_share = col("uses") / F.sum("uses").over(Window.partitionBy("word"))
    is_stop_word = length("word") <= _MAX_STOP_WORD_LENGTH
    rank_window = Window.partitionBy("topic_id").orderBy(
        is_stop_word, desc("weight"), "word"
    )
    ranked_words = array_sort(collect_list(struct("place", "word"))).word
    return (
        word_counts.withColumn("weight", col("uses") * topic_share)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= _WORDS_PER_TOPIC)
        .groupBy("topic_id")
        .agg(array_join(ranked_words, " ").alias("topic_words"))
        .join(
            assigned.groupBy("topic_id").agg(count("*").alias("tender_count")),
            "topic_id",
        )
    )


def cluster_tender_topics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    topic_count: int = 20,
    fitting: TrainingConfig = TrainingConfig(tolerance=0.02),
) -> DataFrame:
    """Assign a topic to each named tender, and write topic words and sizes to tender_topics."""
    lake = Lake(spark, input_dir, output_dir)
    tenders = lake.read_parallel(TENDERS).filter(has_words(col("tender_name")))
    hashed = with_hashed_features(
        tenders, _weighted_stems("tender_name"), fitting, "counts"
    )
    term_counts = materialize(hashed.select("tender_id", "tender_name", "counts"))
    assigned = _assign_topics(term_counts, topic_count, fitting)
    assigned = materialize(assigned.select("tender_id", "tender_name", "topic_id"))
    # There are at most topic_count topics, so they are safe to broadcast.
    topics = broadcast(lake.replace(TOPICS, _describe_topics(assigned)))
    return assigned.join(topics, "topic_id").select(
        "tender_id", "topic_id", "topic_words"
    )
