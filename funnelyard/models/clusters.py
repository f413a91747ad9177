"""Behavioural customer segmentation using k-means on response and revenue features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, log1p, struct

from funnelyard.functions import alias_columns
from funnelyard.functions.draws import DEFAULT_SEED
from funnelyard.operators.joins import join_fact_aggregates
from funnelyard.plans.measures import response_counts, revenue_measures
from funnelyard.schemas import RESPONSES
from funnelyard.sources.files import write_parquet
from funnelyard.workspace import materialize

NUM_CLUSTERS = 4
BEHAVIOUR_FEATURES = ["contacts", *RESPONSES, "net_revenue"]


def build_behaviour_features(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the `BEHAVIOUR_FEATURES` columns for every contacted customer."""
    responses = (
        events.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(*alias_columns(response_counts()))
    )
    return join_fact_aggregates(
        responses, "customer_id", [(transactions, revenue_measures("net_revenue"))]
    )


def cluster_customers(
    behaviour: DataFrame,
    summary_path: str,
    num_clusters: int = NUM_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `cluster_no` to the output of `build_behaviour_features`, and write each cluster's size and centroid.

    Features are log-transformed and standardized. Customers with identical features are collapsed into
    one weighted row for fitting.
    """
    behaviour = materialize(behaviour, "behaviour")
    feature_counts = materialize(
        behaviour.groupBy(*BEHAVIOUR_FEATURES).count(), "patterns"
    )
    scaled_features = _standardize_features(feature_counts)
    features = array_to_vector(array(*scaled_features.values()))
    train_df = feature_counts.withColumn("features", features)

    if feature_counts.isEmpty():
        clustered_counts, clustered_customers = (
            df.withColumn("cluster_no", lit(0)) for df in (feature_counts, behaviour)
        )
    else:
        k_means = KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            maxIter=100,
            tol=0.005,
            solver="row",
            seed=seed,
        )
        model = (
            k_means.setWeightCol("count").setPredictionCol("cluster_no").fit(train_df)
        )
        clustered_counts = model.transform(train_df)
        clustered_customers = model.transform(
            behaviour.withColumn("features", features)
        )

    means = [
        _weighted_mean(feature).alias(name) for name, feature in scaled_features.items()
    ]
    write_parquet(
        clustered_counts.groupBy("cluster_no").agg(
            F.sum("count").alias("customers"), *means
        ),
        summary_path,
    )
    return clustered_customers.drop("features")


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("count")) / F.sum("count")


def _standardize_features(feature_counts: DataFrame) -> dict[str, Column]:
    """Log-transform each feature and scale it to mean 0 and variance 1 over all customers; 0 if it is constant."""
    logs = {name: log1p(greatest(name, lit(0))) for name in BEHAVIOUR_FEATURES}
    moments = feature_counts.agg(
        *(
            struct(
                _weighted_mean(log), _weighted_mean(log * log), F.min(log) < F.max(log)
            )
            for log in logs.values()
        )
    ).first()
    return {
        name: (
            (log - mean) / max(mean_square - mean**2, 1e-18) ** 0.5
            if has_variance
            else lit(0.0)
        )
        for (name, log), (mean, mean_square, has_variance) in zip(
            logs.items(), moments, strict=True
        )
    }
