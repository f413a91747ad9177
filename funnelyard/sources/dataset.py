"""A folder of source tables, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from funnelyard import schemas
from funnelyard.functions.dates import parse_date_columns
from funnelyard.operators.keys import deduplicate_and_drop_conflicts
from funnelyard.sources.landing import FileArchive

SOURCE_TABLES = ("customers", "campaigns", "campaign_events", "campaign_transactions")


@dataclass(frozen=True)
class Dataset:
    """The tables in a data folder, either raw or prepared for the analyses in `plans`.

    The `valid_` tables are deduplicated to one row per non-null id. Ids with conflicting
    rows are dropped, since there is no way to tell which row is correct.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table, leaving its dates as strings."""
        return self.spark.read.schema(schemas.TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def source_tables(self) -> dict[str, DataFrame]:
        """Return the four raw source tables used for campaign performance."""
        return {name: self.table(name) for name in SOURCE_TABLES}

    def preparation_inputs(self) -> dict[str, DataFrame]:
        """Return the four source tables, keyed by the preparation job's output table names."""
        tables = self.source_tables()
        tables["transactions"] = tables.pop("campaign_transactions")
        return tables

    def stream(self, name: str, max_bytes_per_batch: int = 64 * 2**30) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream, with no ordering guarantee."""
        reader = self.spark.readStream.schema(schemas.TABLES[name])
        # A file stream requires a directory or a glob. The braces make the path a glob, so a single file also works.
        return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )

    @property
    def archive(self) -> FileArchive:
        return FileArchive(self.table("raw_files"))

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def campaigns(self) -> DataFrame:
        return parse_date_columns(self.table("campaigns"))

    @property
    def events(self) -> DataFrame:
        return self.table("campaign_events")

    @property
    def transactions(self) -> DataFrame:
        return parse_date_columns(self.table("campaign_transactions"))

    @property
    def holdouts(self) -> DataFrame:
        return self.table("campaign_holdouts")

    @property
    def checkouts(self) -> DataFrame:
        return self.table("checkouts")

    @property
    def touches(self) -> DataFrame:
        return self.table("touch_log")

    @property
    def customer_updates(self) -> DataFrame:
        return self.table("customer_updates")

    @property
    def corrections(self) -> DataFrame:
        return parse_date_columns(self.table("transaction_corrections"))

    @property
    def valid_customers(self) -> DataFrame:
        return deduplicate_and_drop_conflicts(self.customers, "customer_id")

    @property
    def valid_campaigns(self) -> DataFrame:
        return parse_date_columns(
            deduplicate_and_drop_conflicts(self.table("campaigns"), "campaign_id")
        )

    @property
    def valid_transactions(self) -> DataFrame:
        return parse_date_columns(
            deduplicate_and_drop_conflicts(
                self.table("campaign_transactions"), "transaction_id"
            )
        )
