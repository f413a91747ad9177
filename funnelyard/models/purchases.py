"""Transaction-level models for order value and refund risk.

Both take one row per transaction, enriched by `base.with_campaign_and_customer_features`.
"""

from typing import Self

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, exp, log

from funnelyard.functions.numbers import zero_fill
from funnelyard.models.base import (
    SavedModel,
    quantized_log1p,
    fit_and_save,
    fit_classifier,
    predict,
    predict_probability,
)
from funnelyard.operators.joins import skew_join
from funnelyard.schemas import CUSTOMER_ATTRIBUTES
from funnelyard.sources.files import write_parquet
from funnelyard.workspace import materialize

# Shrink each customer effect towards zero, as if the customer had this many extra purchases with zero residual.
CUSTOMER_EFFECT_PRIOR_PURCHASES = 2.5

_CONTEXT_FEATURES = ["channel", *CUSTOMER_ATTRIBUTES]


class OrderValueModel(SavedModel):
    """Linear regression of log gross amount, plus a per-customer effect estimated from the residuals.

    The log scale limits the influence of very large orders, so the prediction is a typical order value.
    """

    keeps_customer_history = True

    @classmethod
    def train(cls, train_df: DataFrame, model_dir: str) -> Self:
        """Train on purchases with a positive `gross_amount`."""
        log_amount = log("gross_amount")
        group_means = train_df.groupBy(*_CONTEXT_FEATURES).agg(
            avg(log_amount).alias("label"), count("*").alias("count")
        )
        regression = LinearRegression(
            weightCol="count", regParam=0.001, solver="normal"
        )
        model = fit_and_save(
            materialize(group_means, "examples"),
            _CONTEXT_FEATURES,
            regression,
            model_dir,
        )
        effect = F.sum(log_amount - col("prediction")) / (
            count("*") + CUSTOMER_EFFECT_PRIOR_PURCHASES
        )
        customer_effects = (
            predict(model, train_df).groupBy("customer_id").agg(effect.alias("habit"))
        )
        return cls(model, write_parquet(customer_effects, f"{model_dir}/customers"))

    def score(self, purchases: DataFrame) -> DataFrame:
        """Add `predicted_gross`, rounded up to whole cents. The actual purchase amounts are not used."""
        scored_df = skew_join(
            predict(self.fitted, purchases),
            self.customer_history,
            ["customer_id"],
            like=purchases,
        )
        predicted_gross = ceil(exp(col("prediction") + zero_fill("habit")) * 100) / 100
        return scored_df.select(
            *purchases.columns, predicted_gross.alias("predicted_gross")
        )


class RefundModel(SavedModel):
    """Logistic regression on order value, channel and customer attributes."""

    @classmethod
    def train(cls, train_df: DataFrame, model_dir: str) -> Self:
        """Train on purchases with a boolean `refunded` label."""
        return cls(
            fit_classifier(
                cls._with_features(train_df),
                [*_CONTEXT_FEATURES, "basket", "unpriced"],
                "refunded",
                model_dir,
            )
        )

    def score(self, purchases: DataFrame) -> DataFrame:
        """Add the refund `probability`. Status and net amount are not used because they would leak the label."""
        scored_df = predict_probability(self.fitted, self._with_features(purchases))
        return scored_df.select(*purchases.columns, "probability")

    @staticmethod
    def _with_features(purchases: DataFrame) -> DataFrame:
        gross = col("gross_amount")
        return purchases.withColumns(
            {
                "basket": quantized_log1p(gross),
                "unpriced": gross.isNull() | (gross <= 0),
            }
        )
