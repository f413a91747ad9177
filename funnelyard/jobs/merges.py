"""Incrementally merged tables that tolerate late, duplicate and out-of-order changes.

Each table's merge is idempotent and independent of how the changes are ordered or batched, so a failed job
can simply be rerun. The cost of a merge scales with the batch size, not the table size.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StructField, StructType

from funnelyard import schemas
from funnelyard.functions import alias_columns
from funnelyard.functions.dates import parse_date_columns
from funnelyard.functions.labels import first_matching_label
from funnelyard.operators.grouping import aggregate_partitioned
from funnelyard.operators.keys import latest_per_key
from funnelyard.plans.measures import contacts
from funnelyard.plans.quality.quarantine import kept_rows, triage_keys
from funnelyard.schemas import CONTACT_KEY, DELETE, STAGES
from funnelyard.sources.arrivals import ARRIVAL_BATCHES, split_by_arrival_time
from funnelyard.sources.files import write_parquet
from funnelyard.sources.merge_table import MergeTable


class IncrementalTable(ABC):
    """Base class for a table in `folder` that is initialized from a snapshot and then updated incrementally."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._schema = schema
        self._table = MergeTable(spark, folder, schema, self._fold)

    @abstractmethod
    def open(self, snapshot_df: DataFrame) -> None:
        """Write the initial snapshot, which predates all changes. Do nothing if already initialized."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last merged batch."""

    @abstractmethod
    def _fold(self, df: DataFrame) -> DataFrame:
        """Apply the merge rule, reducing existing rows and changes to one row per key."""

    def merge(self, changes_df: DataFrame, max_batches: int = ARRIVAL_BATCHES) -> None:
        """Merge changes in up to `max_batches` batches, ordered by `received_at`. Each batch commits atomically."""
        for batch_filter in split_by_arrival_time(changes_df, max_batches):
            self._table.merge(
                self._as_rows(changes_df.filter(batch_filter)).to(self._schema)
            )

    def compact(self) -> None:
        """Compact the table into a single plain Parquet folder to make reads cheaper."""
        self._table.compact()

    def _as_rows(self, changes_df: DataFrame) -> DataFrame:
        """Map change records to the table's columns."""
        return parse_date_columns(changes_df)


class CustomerMaster(IncrementalTable):
    """Customer master table that keeps the latest record for each customer.

    Deletes are retained as tombstones, so a late-arriving older upsert cannot restore a deleted customer.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            folder,
            schemas.to_storage_schema(
                schemas.CUSTOMER_UPDATES, without=["received_at"]
            ),
        )

    def open(self, snapshot_df: DataFrame) -> None:
        self._table.create(snapshot_df.to(self._schema))

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .filter(_is_not_deleted())
            .select(*schemas.CUSTOMERS.names, "changed_at")
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["customer_id"], ["changed_at", "update_id"])


class CorrectedTransactions(IncrementalTable):
    """One row per transaction in `<folder>/transactions`, which its latest correction replaces or voids.

    It is opened with unvetted rows. Those with a null or conflicting id go to `<folder>/quarantine`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = schemas.to_storage_schema(
            schemas.CORRECTIONS, without=["clerk_note", "received_at"]
        )
        super().__init__(spark, f"{folder}/transactions", schema)
        self._quarantine = f"{folder}/quarantine"

    def open(self, snapshot_df: DataFrame) -> None:
        if not self._table.next_batch():
            flagged_df = triage_keys(snapshot_df, ["transaction_id"])
            write_parquet(
                flagged_df.filter(col("reason").isNotNull()), self._quarantine
            )
            self._table.create(
                parse_date_columns(kept_rows(flagged_df)).to(self._schema)
            )

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .filter(_is_not_deleted())
            .select(*schemas.TRANSACTIONS.names, "correction_id")
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["transaction_id"], ["changed_at", "correction_id"])


class Contacts(IncrementalTable):
    """Table with one row per campaign and customer, initialized from events.

    A touch inserts a contact or sets a stage flag. Flags are never unset, so `outcome` can be derived by comparing
    a contact's current and initial stage counts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            folder,
            StructType([*schemas.EVENTS, StructField("opening_stages", IntegerType())]),
        )

    def open(self, snapshot_df: DataFrame) -> None:
        self._table.create(
            contacts(snapshot_df, STAGES).withColumn(
                "opening_stages", _count_stages_reached()
            )
        )

    def read(self) -> DataFrame:
        initial_count = col("opening_stages")
        conditions = {
            "inserted": initial_count.isNull(),
            "updated": _count_stages_reached() > initial_count,
        }
        outcome = first_matching_label(conditions, otherwise="unchanged")
        return self._table.read().select(
            *schemas.EVENTS.names, outcome.alias("outcome")
        )

    def _as_rows(self, changes_df: DataFrame) -> DataFrame:
        touches_df = changes_df.filter(col("stage").isin(*STAGES)).dropna(
            subset=CONTACT_KEY
        )
        return touches_df.select(
            *CONTACT_KEY,
            *alias_columns({stage: col("stage") == stage for stage in STAGES}),
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        max_exprs = [F.max(name).alias(name) for name in (*STAGES, "opening_stages")]
        return aggregate_partitioned(df, CONTACT_KEY, *max_exprs)


def _is_not_deleted() -> Column:
    return ~col("change_type").eqNullSafe(DELETE)


def _count_stages_reached() -> Column:
    return sum(col(stage).cast("int") for stage in STAGES)
