"""Feature engineering and model training helpers for Spark ML."""

import logging
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, concat_ws, lit

from tenderlake.sources.folders import materialize

log = logging.getLogger(__name__)

_RIDGE_PENALTY_WEIGHT = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Model training settings. Training always uses all examples, without sampling.

    Training converges when an iteration's change is below `tolerance`. A warning is logged if it
    reaches `max_iterations`. Words and other tokens are hashed into `hash_slots` features, which
    alone determines the model size; increase it for a larger vocabulary.
    """

    tolerance: float = 1e-3
    max_iterations: int = 200
    hash_slots: int = 1 << 15

    def run(self, estimator: Estimator, examples: DataFrame) -> Model:
        model = estimator.setParams(
            tol=self.tolerance, maxIter=self.max_iterations
        ).fit(examples)
        summary = model.summary
        iterations = (
            summary.numIter if hasattr(summary, "numIter") else summary.totalIterations
        )
        if iterations >= self.max_iterations:
            log.warning(
                "%s has not converged in %d iterations.",
                type(model).__name__,
                iterations,
            )
        return model


def build_feature_tokens(**values: Column) -> Column:
    """Build an array of `name=value` tokens. Null is treated as a separate category."""
    tokens = [
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in values.items()
    ]
    return array(*tokens)


def with_hashed_features(
    df: DataFrame,
    tokens: Column,
    config: TrainingConfig,
    output_column: str = "features",
) -> DataFrame:
    """Add a term frequency vector. Hashing needs no vocabulary, so it handles unseen tokens."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol=output_column, numFeatures=config.hash_slots
    )
    return hashing_tf.transform(df.withColumn("tokens", tokens))


def fit_linear(
    estimator: Estimator,
    examples: DataFrame,
    config: TrainingConfig,
    width: int | None = None,
) -> Model:
    """Fit a linear or logistic regression to `features` and `label`, with a ridge penalty.

    The penalty applies to unstandardized features and has the weight of a fixed number of
    examples, so it shrinks the coefficients of rare tokens and weakens as the catalogue grows.
    Set `width` to the vector size if the features do not come from `with_hashed_features`.
    """
    width = width or config.hash_slots
    # Spark's estimators fail on empty training data, so add a low-weight dummy row per label.
    zero_vector = array_to_vector(array_repeat(lit(0.0), width))
    label = col("id").cast("double")
    dummy_examples = examples.sparkSession.range(2, numPartitions=1).select(
        zero_vector, label, lit(1e-6)
    )
    weighted_examples = examples.select(
        "features", col("label").cast("double"), lit(1.0).alias("weight")
    )
    training_data = materialize(weighted_examples.union(dummy_examples))
    penalty = _RIDGE_PENALTY_WEIGHT / training_data.count()
    estimator.setParams(regParam=penalty, standardization=False, weightCol="weight")
    return config.run(estimator, training_data)
