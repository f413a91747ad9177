"""Forecast a campaign's net revenue from its attributes and audience, before any responses are observed."""

from typing import Self

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from funnelyard.functions.numbers import (
    clamp,
    round_half_even,
    safe_ratio,
    sum_money,
    zero_fill,
)
from funnelyard.models.base import (
    TARGETING_FEATURES,
    SavedModel,
    fit_and_save,
    predict,
    with_targeting_features,
)
from funnelyard.operators.joins import skew_join
from funnelyard.plans.performance.funnel import compute_funnel_by_segment
from funnelyard.schemas import CUSTOMER_ATTRIBUTES
from funnelyard.workspace import materialize

# A group's revenue per contact is smoothed towards the global mean with this pseudo-count, then clamped
# to these multiples of the mean, so that empty groups and outlier orders cannot destabilize the fit.
PRIOR_CONTACTS = 3
REVENUE_PER_CONTACT_RANGE = (0.05, 20.0)

_GROUP_KEYS = ["campaign_id", *CUSTOMER_ATTRIBUTES]


def build_audience_groups(
    events: DataFrame, campaigns: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return `customers_sent` per campaign, segment and loyalty membership, joined to the campaign attributes."""
    send_counts = compute_funnel_by_segment(events, customers).select(
        *_GROUP_KEYS, "customers_sent"
    )
    return send_counts.join(campaigns, "campaign_id")


class RevenueForecast(SavedModel):
    """Multiplicative model of revenue per contact by channel, segment, loyalty membership and conversion target.

    Splitting each audience into groups gives many more observations than there are campaigns.
    """

    @classmethod
    def train(
        cls,
        audience_groups: DataFrame,
        transactions: DataFrame,
        customers: DataFrame,
        model_dir: str,
    ) -> Self:
        """Train on the output of `build_audience_groups` for past campaigns and each group's net revenue."""
        group_revenue = (
            skew_join(transactions, customers, ["customer_id"])
            .groupBy(struct(*_GROUP_KEYS).alias("group"))
            .agg(sum_money("net_amount").alias("spent"))
        )
        train_df = with_targeting_features(audience_groups).join(
            group_revenue, struct(*_GROUP_KEYS) == col("group"), "left"
        )
        train_df = materialize(
            train_df.select(*TARGETING_FEATURES, "customers_sent", "spent"), "examples"
        )
        global_mean = max(
            train_df.agg(
                safe_ratio(sum_money("spent"), F.sum("customers_sent"))
            ).first()[0]
            or 0,
            1e-6,
        )
        smoothed = (zero_fill("spent") + PRIOR_CONTACTS * global_mean) / (
            col("customers_sent") + PRIOR_CONTACTS
        )
        train_df = train_df.withColumn(
            "label",
            clamp(
                smoothed, *(bound * global_mean for bound in REVENUE_PER_CONTACT_RANGE)
            ),
        )
        regression = GeneralizedLinearRegression(
            family="poisson", weightCol="customers_sent", regParam=0.01, tol=1e-3
        )
        return cls(fit_and_save(train_df, TARGETING_FEATURES, regression, model_dir))

    def score(self, audience_groups: DataFrame) -> DataFrame:
        """Return `customers_sent` and `predicted_revenue` for each campaign in `audience_groups`."""
        revenue = round_half_even(F.sum(col("prediction") * col("customers_sent")), 2)
        return (
            predict(self.fitted, with_targeting_features(audience_groups))
            .groupBy("campaign_id")
            .agg(
                F.sum("customers_sent").alias("customers_sent"),
                revenue.alias("predicted_revenue"),
            )
        )
