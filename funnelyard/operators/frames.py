"""General-purpose helpers for creating and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, assert_true, count, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelyard.sizes import estimate_size_bytes, get_total_cores

MIN_SCAN_PARTITION_BYTES = 16 * 2**20


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows. It is embedded in the plan, so reading it starts no Python task."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum every other column, preserving column names."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count."""
    counts = {
        name: table.agg(count("*").alias("row_count")) for name, table in tables.items()
    }
    return union_labelled(counts, "table_name")


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition ahead of expensive work if the input files are too small to give each core a scan partition.

    Larger inputs already get enough parallelism from the scan and are not shuffled.
    """
    cores = get_total_cores(rows.sparkSession)
    if (
        rows.isStreaming
        or estimate_size_bytes(rows) >= cores * MIN_SCAN_PARTITION_BYTES
    ):
        return rows
    return rows.repartition(cores)


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how many downstream filters reference it.

    Predicate pushdown inlines a regular column's expression into each filter. Wrapping it in a generator
    prevents this, because the optimizer does not push a filter below the generator that produces its input.
    """
    return rows.withColumn(name, explode(array(value)))


def assert_rows(rows: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Return all rows unchanged, failing the job if any row does not satisfy `condition`.

    The assertion is implemented as a filter so that column pruning cannot remove it.
    """
    return rows.where(assert_true(condition, message).isNull())
