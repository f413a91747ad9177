"""Export files that round-trip losslessly. Each output is a folder of part files and is fully overwritten."""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelyard.filesystem import SUCCESS_MARKER_OPTIONS, copy_file, glob_paths
from funnelyard.operators.frames import inline_table
from funnelyard.sources.status import replacing
from funnelyard.workspace import run_concurrently, create_scratch_folder

# Spark's default formats truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Standard CSV. Spark's defaults would trim whitespace, escape quotes with a backslash and rewrite line breaks.
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write UTF-8 CSV with a header and read it back. Nulls are written as empty fields and empty strings as `""`.

    Sort order is preserved across part files, in file name order. `single_file` coalesces to one
    partition and is intended for small reports.
    """
    (rows.coalesce(1) if single_file else rows).write.options(**_CSV_OPTIONS).csv(
        path, mode="overwrite"
    )
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read `write_csv` output, inferring the schema in an extra pass if none is given. A malformed file fails the job."""
    # The parser reports an empty field as `nullValue`. A unique sentinel keeps `""` distinct from null.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    return reader.csv(
        path,
        schema,
        inferSchema=schema is None,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def write_jsonl(rows: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines, including null fields, and read it back."""
    rows.write.options(**_TIMESTAMP_OPTIONS).json(
        path, mode="overwrite", ignoreNullFields=False
    )
    return read_jsonl(rows.sparkSession, path, rows.schema)


def read_jsonl(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read `write_jsonl` output, inferring the schema in an extra pass if none is given. A malformed line fails the job."""
    return spark.read.options(**_TIMESTAMP_OPTIONS).json(path, schema, mode="FAILFAST")


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet and read it back."""
    rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_parquet_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet folders into one DataFrame, which is empty if `paths` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else inline_table(spark, [], schema)
    )


def write_csv_and_parquet(
    reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write each report to `folder` as both `<name>.csv` and `<name>.parquet`, and return the Parquet copies."""
    writes = [
        partial(write_parquet, rows, f"{folder}/{name}.parquet")
        for name, rows in reports.items()
    ]
    writes += [
        partial(write_csv, rows, f"{folder}/{name}.csv")
        for name, rows in reports.items()
    ]
    spark = next(iter(reports.values())).sparkSession
    with replacing(spark, folder):
        written_dfs = run_concurrently(spark, writes)
    return dict(zip(reports, written_dfs[: len(reports)], strict=True))


def write_single_files(report: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a small report as the single files `<name>.csv` and `<name>.parquet`, and return the Parquet copy."""
    spark = report.sparkSession
    staging_folder = create_scratch_folder(spark, name)
    write_csv_and_parquet({name: report.coalesce(1)}, staging_folder)
    with replacing(spark, folder):
        for file_name in (f"{name}.csv", f"{name}.parquet"):
            (part_file,) = glob_paths(spark, f"{staging_folder}/{file_name}/part-*")
            copy_file(spark, part_file, f"{folder}/{file_name}")
    return spark.read.schema(report.schema).parquet(f"{folder}/{name}.parquet")


def write_partitioned(
    rows: DataFrame, path: str, partition_col: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet partitioned by `partition_col` and read it back.

    Rebalancing writes one file for a small partition and splits a large one across as many tasks as needed.
    `sort_by` sorts the rows within each file so that readers can skip row groups.
    """
    sorted_df = rows.hint("rebalance", partition_col).sortWithinPartitions(
        partition_col, *sort_by
    )
    writer = sorted_df.write.option("partitionOverwriteMode", "static").partitionBy(
        partition_col
    )
    writer.parquet(path, mode="overwrite")
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
