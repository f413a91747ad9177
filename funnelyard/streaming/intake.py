"""Streaming ingestion of newly delivered files and validation of incoming events."""

import math
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from funnelyard import schemas
from funnelyard.functions.labels import first_matching_label, is_true
from funnelyard.functions.numbers import sum_money
from funnelyard.operators.frames import (
    add_up,
    repartition_small_input,
    union_all,
    union_labelled,
)
from funnelyard.operators.joins import skew_join
from funnelyard.plans.quality.checks import flag_orphans
from funnelyard.schemas import CONTACT_KEY
from funnelyard.sources.batch_log import BatchLog
from funnelyard.sources.landing import LandingZone
from funnelyard.streaming.runner import (
    UNTIL_CAUGHT_UP,
    Schedule,
    with_materialized_batch,
    repartition_within_scan_tasks,
    flag_new_keys,
)
from funnelyard.workspace import cached, computed, run_concurrently

ACCEPTED = "accepted"
VALIDATION_STATUSES = (ACCEPTED, "repeated", "unknown_customer", "unknown_campaign")


class FileIngestionJob:
    """Appends the records of each delivered event and transaction file to a Parquet table, exactly once.

    `landing_zone` must return streaming DataFrames. Spark's checkpoint tracks the ingested files, and its
    file sink makes a batch visible to readers only once it is fully committed.
    """

    def __init__(self, spark: SparkSession, landing_zone: LandingZone, base_dir: str):
        self._spark = spark
        self._folder = base_dir
        self._streams = {
            "campaign_events": landing_zone.events(),
            "transactions": landing_zone.transactions(),
        }

    def start(self, schedule: Schedule = UNTIL_CAUGHT_UP) -> list[StreamingQuery]:
        """Start one query for each of the two tables. A malformed file fails its query."""
        return [
            schedule.start(
                self._spark,
                stream.writeStream.format("parquet").option(
                    "path", f"{self._folder}/{name}"
                ),
                f"{self._folder}/checkpoint/{name}",
            )
            for name, stream in self._streams.items()
        ]

    def tables(self) -> dict[str, DataFrame]:
        """Return the ingested tables by name. Each record includes its source `file_path`."""
        return {
            name: self._spark.read.schema(stream.schema).parquet(
                f"{self._folder}/{name}"
            )
            for name, stream in self._streams.items()
        }

    def totals(self) -> DataFrame:
        """Return the ingested row counts, net revenue and source file count per campaign id."""
        is_event = col("table") == "campaign_events"
        return (
            union_labelled(self.tables(), "table")
            .groupBy("campaign_id")
            .agg(
                count_if(is_event).alias("event_rows"),
                count_if("converted").alias("converted_rows"),
                count_if(~is_event).alias("transaction_rows"),
                sum_money("net_amount").alias("net_revenue"),
                count_distinct("file_path").alias("file_count"),
            )
        )


class EventValidationJob:
    """Writes one event per known contact to `<base_dir>/accepted`, and all others to `<base_dir>/quarantine`.

    Streaming state tracks the row count per contact, and each batch writes its status counts to `<base_dir>/counts`,
    so neither a batch nor the totals need to scan the output tables. `customers` and `campaigns` are static
    DataFrames and may contain duplicate ids.
    """

    def __init__(self, customers: DataFrame, campaigns: DataFrame, base_dir: str):
        spark = customers.sparkSession
        self._customers = customers
        self._campaigns = campaigns
        self._folder = base_dir
        quarantine_schema = StructType(
            [*schemas.EVENTS, StructField("verdict", schemas.STRING)]
        )
        self.accepted = BatchLog(spark, f"{base_dir}/accepted", schemas.EVENTS)
        self.quarantine = BatchLog(spark, f"{base_dir}/quarantine", quarantine_schema)
        count_fields = [
            StructField("campaign_id", schemas.STRING),
            *(StructField(status, schemas.LONG) for status in VALIDATION_STATUSES),
        ]
        self._counts = BatchLog(spark, f"{base_dir}/counts", StructType(count_fields))

    def start(
        self, events: DataFrame, schedule: Schedule = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        """Start validating an event stream. Each batch also carries a marker row for each duplicated contact in it."""
        contact_counts = flag_new_keys(
            repartition_within_scan_tasks(events, CONTACT_KEY),
            CONTACT_KEY,
            count("*").alias("rows"),
        )
        duplicate_keys = contact_counts.filter(col("rows") > 1).drop("rows")
        combined = union_all([events, duplicate_keys])
        return schedule.for_each_batch(
            combined, with_materialized_batch(self._store), f"{self._folder}/checkpoint"
        )

    def totals(self) -> DataFrame:
        """Return row counts per campaign id and status. Batches that predate the stored counts are counted on read."""
        first_counted_batch = min(self._counts.newest_first(math.inf), default=math.inf)
        rejected = self.quarantine.read(before=first_counted_batch)
        earlier_counts = _count_by_validation_status(
            union_all([self.accepted.read(before=first_counted_batch), rejected]),
            rejected,
        )
        return add_up(union_all([self._counts.read(), earlier_counts]), ["campaign_id"])

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Validate and write a batch. It is joined to the duplicate keys once; only suspect rows are then ranked."""
        is_duplicate_marker = col("is_new").isNotNull()
        events = (
            batch_df.filter(~is_duplicate_marker)
            .drop("is_new")
            .withColumn("row_no", monotonically_increasing_id())
        )
        with ExitStack() as stack:
            duplicate_keys = stack.enter_context(
                computed(
                    batch_df.filter(is_duplicate_marker).select(*CONTACT_KEY, "is_new")
                )
            )
            flagged = stack.enter_context(
                computed(self._screen(events, duplicate_keys))
            )
            classified = self._judge(flagged.filter("in_doubt"), duplicate_keys)
            stack.enter_context(cached(classified))
            is_accepted = col("verdict") == ACCEPTED
            rejected = self.quarantine.write(classified.filter(~is_accepted), batch_id)
            accepted = union_all(
                [flagged.filter(~col("in_doubt")), classified.filter(is_accepted)]
            )
            writes = [
                lambda: self.accepted.write(
                    accepted.select(*schemas.EVENTS.names), batch_id
                ),
                lambda: self._counts.write(
                    _count_by_validation_status(events, rejected), batch_id
                ),
            ]
            run_concurrently(batch_df.sparkSession, writes)

    def _screen(self, events: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
        """Flag orphan rows, and set `in_doubt` on both orphans and the rows of duplicated contacts."""
        suspect_keys = duplicate_keys.select(*CONTACT_KEY, lit(True).alias("in_doubt"))
        flagged = skew_join(
            repartition_small_input(events), suspect_keys, CONTACT_KEY, like=events
        )
        flagged = flag_orphans(flagged, self._customers, self._campaigns, like=events)
        is_orphan = col("unknown_campaign") | col("unknown_customer")
        return flagged.withColumn("in_doubt", is_true("in_doubt") | is_orphan)

    @staticmethod
    def _judge(suspect_rows: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
        """Add the `verdict` column. A contact seen in an earlier batch gets a sentinel row that sorts first.

        A contact's rows are first ranked within their source partition. Only each partition's first row is then
        ranked across partitions, so a hot key is never shuffled to a single task.
        """
        sentinel_rows = duplicate_keys.filter(~col("is_new")).select(
            *CONTACT_KEY, lit(-1).alias("row_no")
        )
        is_duplicate = (
            row_number().over(
                Window.partitionBy(*CONTACT_KEY, "part").orderBy("row_no")
            )
            > 1
        )
        ranked = (
            union_all([suspect_rows, sentinel_rows])
            .withColumn("part", spark_partition_id())
            .withColumn("repeated", is_duplicate)
            .withColumn("part", when(col("repeated"), col("part")))
            .withColumn("repeated", col("repeated") | is_duplicate)
            .filter(col("row_no") >= 0)
        )
        rejection_rules = {
            name: col(name)
            for name in ("unknown_campaign", "unknown_customer", "repeated")
        }
        return ranked.select(
            *schemas.EVENTS.names,
            first_matching_label(rejection_rules, otherwise=ACCEPTED).alias("verdict"),
        )


def _count_by_validation_status(events: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count rows per campaign id and validation status, given all `events` and their `rejected` subset."""
    combined = union_all(
        [events.select("campaign_id"), rejected.select("campaign_id", "verdict")]
    )
    accepted_count = count_if(col("verdict").isNull()) - count("verdict")
    rejected_counts = [
        count_if(col("verdict") == status).alias(status)
        for status in VALIDATION_STATUSES
        if status != ACCEPTED
    ]
    return combined.groupBy("campaign_id").agg(
        accepted_count.alias(ACCEPTED), *rejected_counts
    )
