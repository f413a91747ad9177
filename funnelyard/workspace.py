"""Spark job utilities: shared scratch storage, caching, session configuration and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from funnelyard.errors import FunnelyardError
from funnelyard.filesystem import make_temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.split("[")[0] != "local":
        raise FunnelyardError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="funnelyard-"))
    return context.getCheckpointDir()


def make_unique_name(label: str) -> str:
    """Return a folder or database name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder in shared storage. It is deleted when the Spark application ends."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/{make_unique_name(label)}"
    make_temporary_folder(spark, folder)
    return folder


def resolve_output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path for a table written in overwrite mode: a subfolder of `out_dir` or of a scratch folder.

    Overwriting `out_dir` itself would delete any other data stored there.
    """
    return f"{out_dir or create_scratch_folder(spark, name)}/{name}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared storage as Parquet and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Persist DataFrames for the duration of the context. Lost blocks are recomputed from their lineage."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in reversed(frames):
            df.unpersist()


@contextmanager
def computed(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` eagerly for the duration of the context, giving the optimizer accurate size statistics."""
    with cached(rows):
        rows.count()
        yield rows


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions in a thread pool, wait for all of them, and return their results."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
