"""Jobs that keep data on executors between actions must produce the same result after executor loss."""

import threading

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from funnelyard.crosscheck import build_crosscheck_sql
from funnelyard.streaming import queries
from funnelyard.workspace import configured
from tests.support import NO_BROADCAST_CONF, assert_matches_sql


@pytest.fixture
def lost_tables(spark, monkeypatch):
    """Simulate losing all executors by discarding cached blocks and shuffle output before every Parquet write."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write = DataFrameWriter.parquet
    evicted_rdd_ids = []
    eviction_lock = threading.Lock()

    def evict_rdd(rdd_id):
        try:
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        except Py4JJavaError as error:
            # The job may be unpersisting the same RDD in the background.
            if "does not exist" not in str(error):
                raise

    def evict_and_write(writer, *args, **kwargs):
        with eviction_lock:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                evict_rdd(rdd_id)
                evicted_rdd_ids.append(rdd_id)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", evict_and_write)
    return evicted_rdd_ids


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_validate_events,
        queries.stream_campaign_performance,
        queries.stream_engagement_sessions,
    ],
)
def test_batch_recomputed_from_state_is_counted_once(
    spark, awkward_dir, lost_tables, query
):
    with configured(spark, NO_BROADCAST_CONF):
        result = query(spark, awkward_dir).toArrow()
    assert lost_tables
    assert_matches_sql(result, build_crosscheck_sql(query), awkward_dir)
