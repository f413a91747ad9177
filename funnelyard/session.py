"""SparkSession setup for the CLI. The library itself works with any session it is given."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that Spark reads only at startup.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # A job generates more classes than the default cache size of 100; a larger cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults that cluster or spark-submit settings override.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Flags and ids compress so well that even a few megabytes of Parquet are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("funnelyard").config(
        map={**STARTUP_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, default in DEFAULT_CONFIG.items():
        spark.conf.set(name, spark.conf.get(name, default))
    return spark
