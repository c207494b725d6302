"""Spark ML models trained on the tender catalogue.

Each model trains on tenders placed before `split_date` and scores the rest. It is saved under
<output>/models and reloaded for scoring. Its evaluation metric on the held-out rows is logged
and appended to the model_quality table.
"""

import logging
import uuid
from datetime import date

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    ceil,
    col,
    concat,
    count_if,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log10,
    log1p,
    try_divide,
    when,
)

from tenderlake.functions.classifier import is_coded, is_it, product_class
from tenderlake.functions.text import has_words, name_key, stems
from tenderlake.operators.learning import (
    TrainingConfig,
    build_feature_tokens,
    fit_linear,
    with_hashed_features,
)
from tenderlake.sources.folders import materialize
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import MODEL_QUALITY, TENDERS
from tenderlake.vocabulary import CANCELLED_ID, CLOSED_STAGE_IDS

log = logging.getLogger(__name__)

DEFAULT_SPLIT_DATE = date(2024, 1, 1)

_BUYER_COUNTS = (
    "past_tenders",
    "past_it_tenders",
    "recent_tenders",
    "recent_it_tenders",
)

# Natural logs of the minimum and maximum positive prices that the catalogue can store.
_LOG_PRICE_RANGE = (-4.6, 41.4)


class _TrainingRun:
    """Persists one trained model and records its evaluation metric in model_quality."""

    def __init__(self, lake: Lake, name: str):
        self.lake, self.name = lake, name
        self.path = f"{lake.output_dir}/models/{name}-{uuid.uuid4().hex}"

    def save_and_score(self, model: Model, df: DataFrame) -> DataFrame:
        model.save(self.path)
        return type(model).load(self.path).transform(df)

    def report(self, metric: str, value: float | None, row_count: int) -> None:
        log.info(
            "%s: %s is %s on %d held-out rows", self.name, metric, value, row_count
        )
        values = [
            lit(item) for item in (self.name, self.path, metric, value, row_count)
        ]
        metric_df = self.lake.spark.range(1, numPartitions=1).select(values)
        self.lake.insert(MODEL_QUALITY, metric_df.toDF(*MODEL_QUALITY.columns))

    def report_ranking(self, df: DataFrame, label_col: str, score_col: str) -> None:
        labelled = df.select(
            col(label_col).cast("double").alias("label"), score_col
        ).dropna()
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
        count = labelled.count()
        self.report(
            "area_under_roc", evaluator.evaluate(labelled) if count else None, count
        )


def _probability() -> Column:
    return vector_to_array("probability")[1]


def classify_it_tenders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split_date: date = DEFAULT_SPLIT_DATE,
    fitting: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train an IT classifier on the names of OKPD2-coded tenders and score all held-out tenders."""
    lake = Lake(spark, input_dir, output_dir)
    label = when(is_coded("okpd2_codes"), is_it("okpd2_codes"))
    tenders = lake.read_parallel(TENDERS).withColumn("label", label)
    tenders = with_hashed_features(tenders, stems("tender_name"), fitting)
    is_training = (col("placement_date") < split_date).eqNullSafe(True) & is_coded(
        "okpd2_codes"
    )

    run = _TrainingRun(lake, "it_tenders")
    model = fit_linear(LogisticRegression(), tenders.filter(is_training), fitting)
    scored = run.save_and_score(model, tenders.filter(~is_training))
    scores = scored.select(
        "tender_id", label.alias("is_it"), _probability().alias("it_score")
    )
    result = materialize(scores).withColumn("predicted_it", col("it_score") >= 0.5)

    true_positives = count_if(col("is_it") & col("predicted_it"))
    f1 = try_divide(2 * true_positives, count_if("is_it") + count_if("predicted_it"))
    run.report("f1", *result.dropna().agg(f1, F.count("*")).first())
    return result


def estimate_tender_price(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split_date: date = DEFAULT_SPLIT_DATE,
    fitting: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Regress log price on name, product class, law and method to predict later tenders' prices."""
    lake = Lake(spark, input_dir, output_dir)
    tokens = build_feature_tokens(
        law=col("law_id"), method=col("method_id"), product=product_class("okpd2_codes")
    )
    tenders = with_hashed_features(
        lake.read_parallel(TENDERS), concat(stems("tender_name"), tokens), fitting
    )
    tenders = tenders.withColumn("label", F.log("price"))
    is_before_split = col("placement_date") < split_date

    run = _TrainingRun(lake, "tender_price")
    train_df = tenders.filter(is_before_split & (col("price") > 0))
    model = fit_linear(LinearRegression(solver="l-bfgs"), train_df, fitting)
    scored = run.save_and_score(model, tenders.filter(~is_before_split))
    min_log_price, max_log_price = map(lit, _LOG_PRICE_RANGE)
    estimate = exp(least(greatest("prediction", min_log_price), max_log_price))
    result = materialize(
        scored.select("tender_id", "price", estimate.alias("estimated_price"))
    )

    error = F.abs(F.log("estimated_price") - F.log("price"))
    run.report(
        "mean_absolute_log_error", *result.agg(avg(error), F.count(error)).first()
    )
    return result


def predict_cancellation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split_date: date = DEFAULT_SPLIT_DATE,
    fitting: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Predict the cancellation probability of later tenders from features known at placement."""
    lake = Lake(spark, input_dir, output_dir)
    tokens = build_feature_tokens(
        bidding_days=datediff("end_date", "placement_date"),
        law=col("law_id"),
        method=col("method_id"),
        magnitude=floor(2 * log10("price")),
        security=ceil(col("security_pct") / 5),
        product=product_class("okpd2_codes"),
        customer=name_key("customer_name"),
    )
    stage_id = col("stage_id")
    is_before_split = col("placement_date") < split_date
    label = when(stage_id.isin(*CLOSED_STAGE_IDS), stage_id == CANCELLED_ID)
    tenders = with_hashed_features(
        lake.read_parallel(TENDERS), tokens, fitting
    ).withColumn("label", label)

    run = _TrainingRun(lake, "cancellation")
    model = fit_linear(
        LogisticRegression(),
        tenders.filter(is_before_split & label.isNotNull()),
        fitting,
    )
    scores = run.save_and_score(model, tenders.filter(~is_before_split)).select(
        "tender_id", label.alias("was_cancelled"), _probability().alias("cancel_score")
    )
    result = materialize(scores)
    run.report_ranking(result, "was_cancelled", "cancel_score")
    return result


def _build_buyer_histories(
    tenders: DataFrame, split_date: date, quarters: int
) -> DataFrame:
    """Build point-in-time features and next-quarter labels per buyer and quarterly cutoff."""
    cutoffs = [
        add_months(lit(split_date), -3 * offset) for offset in range(quarters + 1)
    ]
    placement_date = col("placement_date")
    cutoff = col("cut")
    is_it_tender = col("is_it")
    is_before_cutoff = placement_date < cutoff
    is_recent = is_before_cutoff & (placement_date >= add_months(cutoff, -6))
    is_next_quarter = ~is_before_cutoff & (placement_date < add_months(cutoff, 3))
    return (
        tenders.filter(has_words(col("customer_name")) & placement_date.isNotNull())
        .withColumns(
            {"customer_key": name_key("customer_name"), "is_it": is_it("okpd2_codes")}
        )
        .withColumn("cut", explode(array(*cutoffs)))
        .groupBy("customer_key", "cut")
        .agg(
            count_if(is_before_cutoff).alias("past_tenders"),
            count_if(is_before_cutoff & is_it_tender).alias("past_it_tenders"),
            count_if(is_recent).alias("recent_tenders"),
            count_if(is_recent & is_it_tender).alias("recent_it_tenders"),
            bool_or(is_next_quarter & is_it_tender).alias("label"),
        )
        .filter(col("past_tenders") > 0)
        .withColumn("features", array_to_vector(array(*map(log1p, _BUYER_COUNTS))))
    )


def predict_it_buyers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split_date: date = DEFAULT_SPLIT_DATE,
    fitting: TrainingConfig = TrainingConfig(),
    training_quarters: int = 3,
) -> DataFrame:
    """Predict which known buyers will publish an IT tender in the quarter starting at `split_date`.

    Training labels come from each of the `training_quarters` before the split. Features always
    use the buyer's full history up to each cutoff.
    """
    lake = Lake(spark, input_dir, output_dir)
    tenders = lake.read_parallel(TENDERS)
    histories = materialize(
        _build_buyer_histories(tenders, split_date, training_quarters)
    )
    is_before_split = col("cut") < split_date

    run = _TrainingRun(lake, "it_buyers")
    model = fit_linear(
        LogisticRegression(),
        histories.filter(is_before_split),
        fitting,
        len(_BUYER_COUNTS),
    )
    result = run.save_and_score(model, histories.filter(~is_before_split)).select(
        "customer_key",
        "past_tenders",
        "past_it_tenders",
        col("label").alias("bought_it"),
        _probability().alias("buy_score"),
    )
    run.report_ranking(result, "bought_it", "buy_score")
    return result
