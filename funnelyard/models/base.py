"""Shared utilities for fitting, saving, loading and scoring supervised models."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, log1p, rint

from funnelyard.functions.labels import is_true
from funnelyard.functions.numbers import clamp, round_half_even
from funnelyard.operators.joins import skew_join
from funnelyard.schemas import CUSTOMER_ATTRIBUTES
from funnelyard.workspace import materialize

# Categorical values are hashed into this many features, so unexpected or unseen values need no vocabulary.
NUM_HASH_FEATURES = 512
PROBABILITY_DIGITS = 6
TARGETING_FEATURES = [
    "channel",
    *CUSTOMER_ATTRIBUTES,
    "on_target",
    "ambition",
    "has_target",
]


@dataclass(frozen=True)
class SavedModel:
    """A fitted model saved in `<model_dir>/model`, with optional per-customer history in `<model_dir>/customers`.

    If the training set was empty, the pipeline has no stages and predicts null.
    """

    fitted: PipelineModel
    customer_history: DataFrame | None = None

    keeps_customer_history: ClassVar[bool] = False

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a saved model to score new rows without retraining."""
        history = (
            spark.read.parquet(f"{model_dir}/customers")
            if cls.keeps_customer_history
            else None
        )
        return cls(PipelineModel.load(f"{model_dir}/model"), history)


def fit_and_save(
    examples: DataFrame,
    feature_cols: Sequence[str],
    estimator: Estimator,
    model_dir: str,
) -> PipelineModel:
    """Fit `estimator` to the `label` column of `examples`, and save it in a pipeline with its feature hasher."""
    stages = []
    if not examples.isEmpty():
        hasher = FeatureHasher(
            numFeatures=NUM_HASH_FEATURES,
            inputCols=list(feature_cols),
            outputCol="features",
        )
        stages = [hasher, estimator.fit(hasher.transform(examples))]
    model = PipelineModel(stages)
    model.write().overwrite().save(f"{model_dir}/model")
    return model


def fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, model_dir: str
) -> PipelineModel:
    """Fit and save a logistic regression that predicts the boolean `label_col`.

    Identical examples are first aggregated into one weighted row. The features have low cardinality, so the
    table that the solver iterates over stays bounded as the data grows.
    """
    weighted_examples = examples.groupBy(
        *feature_cols, col(label_col).cast("double").alias("label")
    ).count()
    estimator = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=30, tol=1e-4, family="binomial"
    )
    return fit_and_save(
        materialize(weighted_examples, "examples"), feature_cols, estimator, model_dir
    )


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a regression model's `prediction` column."""
    return (
        model.transform(df)
        if model.stages
        else df.withColumn("prediction", lit(None).cast("double"))
    )


def predict_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a classifier's `probability`, rounded to remove floating-point noise and clamped strictly between 0 and 1."""
    if not model.stages:
        return df.withColumn("probability", lit(None).cast("double"))
    epsilon = 10.0**-PROBABILITY_DIGITS
    probability = round_half_even(vector_to_array("probability")[1], PROBABILITY_DIGITS)
    return model.transform(df).withColumn(
        "probability", clamp(probability, epsilon, 1 - epsilon)
    )


def with_campaign_and_customer_features(
    df: DataFrame,
    campaigns: DataFrame,
    customers: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the campaign channel and customer attributes, null where unknown. See `skew_join` for `like`."""
    like = like or df
    with_channel = skew_join(
        df, campaigns.select("campaign_id", "channel"), ["campaign_id"], like=like
    )
    return skew_join(
        with_channel,
        customers.select("customer_id", *CUSTOMER_ATTRIBUTES),
        ["customer_id"],
        like=like,
    )


def with_targeting_features(df: DataFrame) -> DataFrame:
    """Derive the remaining `TARGETING_FEATURES` from the campaign target and customer attribute columns."""
    return df.withColumns(
        {
            "on_target": col("customer_segment") == col("target_segment"),
            "ambition": quantized_log1p(col("conversion_target") * 100),
            "has_target": is_true(col("conversion_target") > 0),
        }
    )


def quantized_log1p(value: Column, steps: int = 8) -> Column:
    """Round ln(1 + value) to a multiple of 1 / `steps`, so similar examples aggregate. Null or negative values give 0."""
    return rint(log1p(greatest(value, lit(0))) * steps) / steps
