"""Predict repeat purchases by existing buyers, to identify those at risk of churn."""

import datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, datediff, lit, when

from funnelyard.models.base import (
    SavedModel,
    quantized_log1p,
    fit_classifier,
    predict_probability,
)
from funnelyard.plans.measures import filter_dated_purchases
from funnelyard.schemas import CUSTOMER_ATTRIBUTES

HORIZON = datetime.timedelta(days=90)
FALLBACK_PROBABILITY = 0.5

_FEATURES = [*CUSTOMER_ATTRIBUTES, "frequency", "recency", "tenure"]


def build_buyer_features(
    transactions: DataFrame, customers: DataFrame, as_of: datetime.date
) -> DataFrame:
    """Build point-in-time features for customers who bought before `as_of`, labelled `bought_again` within `HORIZON`."""
    purchase_date = col("transaction_date")
    prior_purchase_date = when(purchase_date < as_of, purchase_date)
    return (
        filter_dated_purchases(transactions)
        .filter(purchase_date < as_of + HORIZON)
        .groupBy("customer_id")
        .agg(
            count_distinct(prior_purchase_date).alias("purchase_days"),
            bool_or(purchase_date >= as_of).alias("bought_again"),
            quantized_log1p(
                datediff(lit(as_of), F.max(prior_purchase_date)) / 30, steps=4
            ).alias("recency"),
            quantized_log1p(
                datediff(lit(as_of), F.min(prior_purchase_date)) / 30, steps=4
            ).alias("tenure"),
        )
        .filter(col("purchase_days") > 0)
        .withColumn("frequency", quantized_log1p(col("purchase_days")))
        .join(customers, "customer_id", "left")
    )


class RepeatPurchaseModel(SavedModel):
    """Logistic regression on purchase frequency, recency, tenure and customer attributes."""

    @classmethod
    def train(
        cls,
        transactions: DataFrame,
        customers: DataFrame,
        cutoff: datetime.date,
        model_dir: str,
    ) -> Self:
        """Train on a snapshot of buyers one `HORIZON` before `cutoff`, so that their labels are fully observed."""
        train_df = build_buyer_features(transactions, customers, cutoff - HORIZON)
        return cls(fit_classifier(train_df, _FEATURES, "bought_again", model_dir))

    def score(self, buyers: DataFrame) -> DataFrame:
        """Add `probability` to the output of `build_buyer_features`. Defaults to 0.5 if there was no training data."""
        scored_df = predict_probability(self.fitted, buyers).select(
            *buyers.columns, "probability"
        )
        return scored_df.fillna({"probability": FALLBACK_PROBABILITY})
