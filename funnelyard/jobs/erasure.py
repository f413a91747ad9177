"""Propagate customer deletions to the stored tables, removing their ids from every file while preserving revenue."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from funnelyard import schemas
from funnelyard.filesystem import read_text_file, write_text_file
from funnelyard.functions.numbers import sum_money
from funnelyard.operators.frames import union_labelled
from funnelyard.operators.joins import skew_join
from funnelyard.operators.keys import latest_per_key
from funnelyard.sources.files import write_parquet
from funnelyard.sources.status import BlueGreenFolder
from funnelyard.workspace import run_concurrently, materialize

# Erasure deletes a customer's rows from personal data tables. Financial tables keep the rows, with a null customer_id.
PERSONAL_DATA_TABLES = ("customers", "campaign_events", "touch_log")
FINANCIAL_TABLES = ("campaign_transactions", "transaction_corrections", "checkouts")
TABLES = PERSONAL_DATA_TABLES + FINANCIAL_TABLES

_AFFECTED_ROWS_FILE = "_AFFECTED_ROWS"


def get_deleted_customer_ids(updates_df: DataFrame) -> DataFrame:
    """Return the ids of customers whose latest update, ordered by `changed_at` then `update_id`, is a delete."""
    changes_df = updates_df.select(
        "customer_id", "changed_at", "update_id", "change_type"
    )
    latest_df = latest_per_key(changes_df, ["customer_id"], ["changed_at", "update_id"])
    return latest_df.filter(col("change_type") == schemas.DELETE).select("customer_id")


class ErasableTables:
    """The six tables that contain customer ids, each stored in a `BlueGreenFolder` at `<folder>/<name>`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._sides = {
            name: BlueGreenFolder(spark, f"{folder}/{name}") for name in TABLES
        }

    def open(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the initial data for each table that does not exist yet."""

        def initialize_table(name: str) -> None:
            with self._sides[name].replacing() as path:
                write_parquet(tables[name], path)

        run_concurrently(
            self._spark,
            [
                partial(initialize_table, name)
                for name in TABLES
                if not self._sides[name].current()
            ],
        )

    def read(self, name: str) -> DataFrame:
        return self._spark.read.schema(schemas.TABLES[name]).parquet(
            self._sides[name].current()
        )

    def erase(self, updates_df: DataFrame) -> None:
        """Erase deleted customers from the tables that still contain them, so a rerun completes an interrupted run."""
        deleted_ids_df = materialize(
            get_deleted_customer_ids(updates_df).withColumn("erased", lit(True)),
            "erased",
        )
        run_concurrently(
            self._spark,
            [partial(self._erase_from, name, deleted_ids_df) for name in TABLES],
        )

    def totals(self) -> DataFrame:
        """Return each table's current totals and the cumulative number of rows deleted or updated by erasures."""

        def summarize(name: str) -> DataFrame:
            revenue = (
                sum_money("net_amount")
                if name == "campaign_transactions"
                else lit(None).cast("double")
            )
            return self.read(name).agg(
                count("*").alias("row_count"),
                lit(self._affected_on(self._sides[name].current()))
                .cast("long")
                .alias("affected_rows"),
                count_distinct("customer_id").alias("distinct_customers"),
                revenue.alias("net_revenue"),
            )

        return union_labelled({name: summarize(name) for name in TABLES}, "table_name")

    def _affected_on(self, path: str) -> int:
        return int(read_text_file(self._spark, f"{path}/{_AFFECTED_ROWS_FILE}") or 0)

    def _write(self, rows: DataFrame, path: str, affected_count: int) -> None:
        write_parquet(rows, path)
        write_text_file(
            self._spark, f"{path}/{_AFFECTED_ROWS_FILE}", str(affected_count)
        )

    def _erase_from(self, name: str, deleted_ids_df: DataFrame) -> None:
        rows = self.read(name)
        blue_green = self._sides[name]
        flagged_df = skew_join(rows, deleted_ids_df, ["customer_id"])
        is_retained = col("erased").isNull()
        matched_count = flagged_df.filter("erased").count()
        affected_count = self._affected_on(blue_green.current()) + matched_count
        if matched_count:
            remaining_df = (
                flagged_df.filter(is_retained)
                if name in PERSONAL_DATA_TABLES
                else flagged_df
            )
            cleaned_df = remaining_df.withColumn(
                "customer_id", when(is_retained, col("customer_id"))
            ).drop("erased")
            with blue_green.replacing() as path:
                self._write(cleaned_df, path, affected_count)
        # Purge the ids from the standby copy too, even if a previous run failed right after the blue/green switch.
        if self._affected_on(blue_green.spare()) != affected_count:
            self._write(self.read(name), blue_green.spare(), affected_count)
